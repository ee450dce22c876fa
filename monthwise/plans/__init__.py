"""End-to-end jobs: the telecom feature preset, quality reports, training and scoring."""
