from monthwise.llm import licences as li
from tests.llm.rows import odd_documents, prose

NOTICES = {
    "mit": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software to deal in the Software without restriction.",
    "apache": "This file is licensed under the Apache License, Version 2.0.",
    "gpl": "You can redistribute it under the terms of the GNU General Public License as published by the Free Software Foundation.",
    "creative_commons": "This text is licensed under CC BY-NC 4.0.",
    "unknown": "This work is licensed under a proprietary license, all rights reserved.",
}

WRAPPED = {
    "mit": """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:""",
    "bsd": """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:""",
    "gpl": """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation, either version 3 of the License, or
(at your option) any later version.""",
}
PLAIN = (
    "He released the album under the Apache name in version 2 of the tour.",
    "The public may use the library free of charge, subject to its rules.",
    "A license to fish was granted to every person in the village.",
)


def test_families_unknown_terms_and_plain_text(spark):
    plain = [(i, "\n".join(prose(i * 100 + k, 20) for k in range(5))) for i in range(150)]
    notices = [(1000 + i, f"{prose(i, 30)}\n{text}\n{prose(i + 9, 30)}") for i, text in enumerate(NOTICES.values())]
    model = li.fit(spark.createDataFrame(plain, "doc_id bigint, text string"))
    unseen = [(2000 + i, prose(90_000 + i, 60)) for i in range(200)]
    found = li.licence_statements(spark.createDataFrame([*notices, *unseen], "doc_id bigint, text string"), model).collect()
    assert {(r.doc_id - 1000, r.paragraph): r.family for r in found} == {(i, 1): family for i, family in enumerate(NOTICES)}

    rows = [(i, f"{prose(i, 30)}.\n\n{text}\n\n{prose(i + 9, 30)}.") for i, text in enumerate([*WRAPPED.values(), *PLAIN])]
    rows.append(rows[0])
    found = sorted((r.doc_id, r.paragraph, r.family) for r in li.licence_statements(spark.createDataFrame(rows, "doc_id bigint, text string"), model).collect())
    assert found == sorted([(0, 2, "mit"), *((i, 2, family) for i, family in enumerate(WRAPPED))])
    odd = odd_documents(spark)
    assert li.licence_statements(odd, model).count() == 0
    assert li.licence_statements(odd.limit(0), model).count() == 0
