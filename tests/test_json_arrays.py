"""Test reading a large JSON array across multiple tasks. The quotes and malformed files are synthetic."""

import json
import random

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, quote, session_settings, values
from tickerloom.sources import json_arrays
from tickerloom.sources.json_arrays import split_json_arrays
from tickerloom.sources.json_files import read_quote_json

# Text that a parser could mistake for JSON syntax unless it tracks string boundaries.
EDGE_CASE_STRINGS = [
    '},{"ticker":"X"},',
    "\\",
    '\\"',
    '"',
    "}",
    "]]",
    "[{",
    ",",
    "é😀",
    "\\\\}",
    "\n",
]
SMALL_SPLITS_CONFIG = {
    "spark.sql.files.maxPartitionBytes": "2000",
    "spark.sql.files.openCostInBytes": "0",
}


def element(rng, depth=0):
    text = "".join(rng.choices(EDGE_CASE_STRINGS, k=rng.randrange(8)))
    if depth == 3 or rng.random() < 0.2:
        return rng.choice([text, text, 1.5, None, {}, []])
    members = [element(rng, depth + 1) for _ in range(rng.randrange(4))]
    return rng.choice(
        [members, {f"{text}{n}": member for n, member in enumerate(members)}]
    )


@pytest.mark.parametrize("block_bytes", [1, 300])
def test_split_preserves_elements_regardless_of_block_boundaries(
    spark, tmp_path, block_bytes
):
    rng = random.Random(block_bytes)
    arrays = [[element(rng) for _ in range(size)] for size in (120, 60, 0)]
    arrays.append([{"long": '}, {"' * 1500}, {"deep": [[{"a": 1}, {"b": 2}]] * 300}, 7])
    for index, array in enumerate(arrays):
        text = json.dumps(array, indent=index % 2 or None, ensure_ascii=False)
        (tmp_path / f"{index}.json").write_text(f"\r\n {text}\n", encoding="utf-8")

    with session_settings(spark, SMALL_SPLITS_CONFIG):
        chunks = values(
            split_json_arrays(spark, str(tmp_path), 100, block_bytes), "value"
        )
    assert len(chunks) > 30
    actual = [item for chunk in chunks for item in json.loads(chunk)]
    assert sorted(map(json.dumps, actual)) == sorted(
        json.dumps(item) for array in arrays for item in array
    )


def test_parallel_read_of_large_file_matches_whole_file_read(
    spark, tmp_path, monkeypatch
):
    rng = random.Random(1)
    quotes = [
        quote(f"T{n}", n, name=rng.choice(EDGE_CASE_STRINGS), note=[{"n": n}])
        for n in range(100)
    ]
    (tmp_path / "large.json").write_text(json.dumps(quotes))
    (tmp_path / "small.json").write_text('{"ticker": "ALONE", "Price": "other"}')
    unsplit_result = read_quote_json(spark, str(tmp_path))

    captured_blocks = []
    original_cuts = json_arrays._cuts
    monkeypatch.setattr(
        json_arrays,
        "_cuts",
        lambda blocks: captured_blocks.append(blocks) or original_cuts(blocks),
    )
    with session_settings(spark, SMALL_SPLITS_CONFIG):
        split_result = read_quote_json(spark, str(tmp_path), split_from_bytes=1000)
        assert (
            split_result.quotes.select(F.spark_partition_id()).distinct().count() > 10
        )
    assert captured_blocks[0].select("start").distinct().count() > 20
    assert split_result.found == unsplit_result.found
    assert_same_rows(split_result.quotes, unsplit_result.quotes)


def bytes_read(spark):
    return sum(
        stats.getBytesRead()
        for stats in spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
    )


def test_numbers_in_string_fields_do_not_trigger_extra_reads(spark, tmp_path):
    market_caps = [9007199254740993 + n for n in range(500)]
    text = json.dumps([quote(market_cap=cap) for cap in market_caps], indent=1)
    # Write with Spark so the file has checksums, which makes even a small read fetch a full buffer.
    spark.range(1, numPartitions=1).select(F.lit(text)).write.text(
        json_dir := str(tmp_path / "json")
    )
    quotes_df = read_quote_json(spark, json_dir).quotes

    bytes_before = bytes_read(spark)
    assert values(quotes_df, "market_cap") == market_caps
    assert len(text) <= bytes_read(spark) - bytes_before < 1.1 * len(text)


@pytest.mark.parametrize("encoding", ["utf-8", "utf-8-sig", "utf-16", "utf-32"])
def test_small_file_spanning_splits_is_read_intact_in_any_encoding(
    spark, tmp_path, encoding
):
    # In UTF-16 and UTF-32, this character contains the JSON record separator byte (0x1E).
    quotes = [quote(f"T{n:02}", name="\u041e") for n in range(20)]
    (tmp_path / "0.json").write_text(
        json.dumps(quotes, indent=1, ensure_ascii=False), encoding=encoding
    )
    with session_settings(spark, SMALL_SPLITS_CONFIG):
        actual = values(read_quote_json(spark, str(tmp_path)).quotes, "ticker", "name")
    assert actual == [(record["ticker"], record["name"]) for record in quotes]


@pytest.mark.parametrize(
    "ending", ["", ', {"name": "cut', ' {"price": 1}]', ', {"price": "high"}]']
)
def test_malformed_small_file_raises_on_read(spark, tmp_path, ending):
    (tmp_path / "0.json").write_text(json.dumps([quote()] * 5, indent=1)[:-1] + ending)
    with pytest.raises(Exception, match="MALFORMED"):
        read_quote_json(spark, str(tmp_path)).quotes.collect()


@pytest.mark.parametrize(
    "ending", ["", ', {"name": "cut', ' {"price": 1}]', ', {"price": "high"}]']
)
def test_malformed_large_file_raises_on_read(spark, tmp_path, ending):
    (tmp_path / "0.json").write_text(json.dumps([quote()] * 5)[:-1] + ending)
    with pytest.raises(Exception, match="whole JSON array|MALFORMED"):
        read_quote_json(spark, str(tmp_path), split_from_bytes=1).quotes.collect()
