"""Which standard texts the notices to station staff were written from."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame

from turnscope.operators.passages import passage_families


def template_families(bulletins: DataFrame, out: str) -> DataFrame:
    """Bulletins that share passages of 50 words or more without being near copies, by family.

    Writes ``out/families`` (which is returned) and ``out/passages``: for each family a passage that two related bulletins share.
    """
    families, passages = passage_families(bulletins, "bulletin_id", "bulletin_text")
    passages.write.parquet(os.path.join(out, "passages"))
    families.write.parquet(os.path.join(out, "families"))
    return bulletins.sparkSession.read.schema(families.schema).parquet(os.path.join(out, "families"))
