"""Test the on-disk size of materialised DataFrames."""

from pathlib import Path
from urllib.parse import urlparse

from chainsift.plans.lineage import materialise


def test_materialise_compresses_hex_strings_to_about_half_size(spark):
    hashes_df = spark.range(20_000).selectExpr("sha2(string(id), 256) AS tx_hash")
    materialised_df = materialise(hashes_df)
    size_bytes = sum(
        Path(urlparse(uri).path).stat().st_size for uri in materialised_df.inputFiles()
    )
    assert size_bytes < 0.6 * 64 * 20_000
    assert sorted(materialised_df.collect()) == sorted(hashes_df.collect())
