"""Hand-worked feature values on a tiny panel: year end, gap, repeated key, NULL account."""

import pytest

from monthwise.plans import features
from tests.panel_builders import golden_tables

ROWS = ["A 202112", "A 202201", "A 202202", "B 202112", "B 202202", "C 202201", "C 202201", "E 202201"]
N = None
EXPECTED = {
    "vchpenalidad": [100, 80, 60, 50, 30, 10, 20, N],
    "dias_activo_contrato": [30, 61, 89, 199, 258, -10, -10, N],
    "trafico_app_total": [4, 6, N, N, N, N, N, N],
    "mins_flujo_total": [10, 2, N, 4, N, N, N, N],
    "trafico_app_tasa": [0.5, N, N, N, N, N, N, N],
    "trafico_app_8_tasa": [0.375, N, N, 0.125, N, N, N, N],
    "nro_traficos_ceros": [7, 8, N, 1, N, N, N, N],
    "nro_grupos": [3, 2, N, N, N, N, N, N],
    "scorecat": [2, 1, N, N, N, N, N, N],
    "roaming_count_m1": [1, N, N, 0, N, N, N, N],
    "gigas_total_m1": [1.5, N, N, N, N, N, N, N],
    "minutos_total_m1": [15, N, N, 7, N, N, N, N],
    "nro_contratos_atual": [2, 1, 2, 2, 2, 2, 2, N],
    "total_vchpenalidad_atual": [150, 80, 90, 150, 90, 30, 30, N],
    "tipo1_nro_contratos": [1, 1, 1, 1, 1, N, N, N],
    "tipo2_nro_contratos": [1, N, 1, 1, 1, N, N, N],
    "cliente_target_mean_30d": [N, 0.5, 0.0, N, 0.0, N, N, N],
    "tipo2_nro_contratos_30d": [N, 1, N, N, N, N, N, N],
    "telefone_ultimo_evento_30d": [N, 1.0, 0.0, N, N, N, N, N],
    "telefone_ultimo_evento_60d": [N, N, 1.0, N, 0.0, N, N, N],
    "diff_nro_contratos_atual_30d": [N, -1, 1, N, 1, N, N, N],
    "diff_total_trafico_app_8_atual_30d": [N, 1, N, N, N, N, N, N],
    "diff_total_vchpenalidad_atual_30d": [N, -70, 10, N, 10, N, N, N],
    "diff_vchpenalidad_atual_30d": [N, -20, -20, N, N, N, N, N],
}


@pytest.fixture(scope="module")
def table(spark):
    rows = features.feature_table(golden_tables(spark)).collect()
    return sorted(rows, key=lambda r: (r["nro_telefono_hash"], r["numperiodo"], r["vchpenalidad"] or 0))


def test_row_count_multiplies_on_repeated_key(table):
    assert [f"{r['nro_telefono_hash']} {r['numperiodo']}" for r in table] == ROWS


@pytest.mark.parametrize("column", sorted(EXPECTED))
def test_feature_values(table, column):
    got = [r[column] for r in table]
    want = EXPECTED[column]
    for g, w in zip(got, want):
        if w is None:
            assert g is None, (column, got, want)
        else:
            assert g == pytest.approx(w), (column, got, want)
