"""Creative Commons licenses are told apart by the terms in their names."""

from __future__ import annotations

from tidewater.llm.license_scan import scan_licenses


def test_each_variant_has_its_own_label(spark):
    texts = {"Creative Commons Attribution 4.0 International": "cc-by", "Creative Commons Attribution License": "cc-by",
             "Creative Commons Attribution-NonCommercial 4.0": "cc-by-nc", "Creative Commons Attribution-NoDerivatives 4.0": "cc-by-nd",
             "Creative Commons Attribution-ShareAlike 3.0 Unported": "cc-by-sa", "Creative Commons Attribution-NonCommercial-ShareAlike 4.0": "cc-by-nc-sa",
             "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0": "cc-by-nc-nd", "creative commons attribution is praised": ""}
    rows = spark.createDataFrame([(i, f"Shared under {t}, as said.") for i, t in enumerate(texts)], "doc_id long, text string")
    found = {r.doc_id: r.labels for r in scan_licenses(rows).collect()}
    assert [found[i] for i in range(len(texts))] == list(texts.values())
