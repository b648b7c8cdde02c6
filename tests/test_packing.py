"""Test that packed keys round-trip losslessly and support lookups."""

import pytest
from pyspark.sql.functions import col, explode, greatest, lit

from pegflow.functions.packing import pack_hex, unpack_hex
from pegflow.operators.reshape import filter_by_keys
from tests.ledgers import address


def test_pack_hex_halves_size_and_round_trips_without_collisions(spark):
    # Synthetic malformed keys.
    malformed_keys = [
        "",
        "0x",
        "0xa",
        "0x0a",
        "0x0A",
        "0X0a",
        "0x0a ",
        "0x0a\n",
        "0x000a",
        "\x00\n",
        "\n",
        "0xé",
        "0xzz",
        None,
    ]
    input_df = spark.range(1).select(
        explode(lit([address(1), *malformed_keys])).alias("text")
    )
    actual = input_df.select(
        "text",
        pack_hex("text").alias("key"),
        unpack_hex(pack_hex("text")).alias("restored"),
    ).collect()
    assert [row.restored for row in actual] == [address(1), *malformed_keys]
    assert len({row.key for row in actual}) == len(actual)
    assert (len(actual[0].key), actual[-1].key) == (21, None)


@pytest.mark.parametrize("others", [3, 300])
def test_filter_by_keys_matches_keys_after_many_duplicates(spark, others):
    stored_df = spark.range(1_000).select(
        pack_hex(col("id").cast("string")).alias("key")
    )
    key_id = greatest(col("id") - 5_999, lit(0))
    lookup_keys_df = spark.range(0, 6_000 + others, 1, 1).select(
        pack_hex(key_id.cast("string")).alias("key")
    )
    assert filter_by_keys(stored_df, lookup_keys_df, "key").count() == 1 + others
