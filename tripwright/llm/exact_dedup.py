"""Exact duplicates by deterministic block naming.

A text is cut into fixed-size blocks. The distinct blocks are sorted and numbered,
which names every block by an integer; then neighbouring names are paired and the
distinct pairs numbered in turn, until each document has one name. Equal names mean
equal texts: numbers are given to contents, not to their hashes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwright.llm.common import ascii_lower, read_corpus, stored

BLOCK_BYTES = 4096


def block_keys(block: str, seed: int) -> list:
    """Two 64-bit hashes that lead a block to its name without moving its bytes again."""
    return [F.xxhash64(F.lit(seed), block).alias("k1"), F.xxhash64(block, F.lit(seed)).alias("k2")]


def named(distinct: DataFrame, by: list[str]) -> DataFrame:
    """Number distinct contents in sorted order within each part; numbers never repeat."""
    return distinct.sortWithinPartitions(*by).withColumn("name", F.monotonically_increasing_id())


def name_blocks(texts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Blocks of ``texts`` (``id``, ``bytes``) as (``row``, ``id``, ``sha``, ``pos``, ``k1``, ``k2``), and their names.

    Hashes only route blocks to names. Should two different blocks ever share
    their hashes, another seed is taken, so names are exact.
    """
    count = F.greatest(F.ceil(F.octet_length("bytes") / BLOCK_BYTES), F.lit(1)).cast("int")
    blocks = F.transform(F.sequence(F.lit(0), count - 1), lambda i: F.substring(
        F.col("bytes"), i * BLOCK_BYTES + 1, F.lit(BLOCK_BYTES)))
    contents = texts.select(F.explode(blocks).alias("block")).distinct()
    seed = 0
    while True:
        names = stored(named(contents, ["block"]).select(*block_keys("block", seed), "name"), "names")
        if names.groupBy("k1", "k2").count().filter("count > 1").isEmpty():
            break
        seed += 1
    rows = texts.select(F.monotonically_increasing_id().alias("row"), "id",
                        F.sha2("bytes", 256).alias("sha"), blocks.alias("blocks"))
    cells = rows.select("row", "id", "sha", F.posexplode("blocks").alias("pos", "block"))
    return stored(cells.select("row", "id", "sha", "pos", *block_keys("block", seed)), "blocks"), names


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each input row: ``id_col``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.

    Texts are equal when they are identical after lower-casing A-Z; a null text
    counts as empty. Of equal texts the row with the largest id stays; among rows
    that also share that id, exactly one does. Null ids rank lowest. Other
    columns are ignored.
    """
    text = ascii_lower(F.coalesce(F.col(text_col), F.lit("")))
    texts = docs.select(F.col(id_col).alias("id"), text.cast("binary").alias("bytes"))
    cells, names = name_blocks(texts)
    parts = cells.join(names, ["k1", "k2"]).select("row", "pos", "name")
    longest = cells.agg(F.max("pos")).first()[0] or 0
    while longest:
        parts = stored(parts, "level")
        pairs = parts.groupBy("row", F.shiftright("pos", 1).alias("pos")).agg(
            F.max(F.when(F.col("pos") % 2 == 0, F.col("name"))).alias("left"),
            F.coalesce(F.max(F.when(F.col("pos") % 2 == 1, F.col("name"))), F.lit(-1)).alias("right"))
        pair_names = stored(named(pairs.select("left", "right").distinct(), ["left", "right"]), "names")
        parts = pairs.join(pair_names, ["left", "right"]).select("row", "pos", "name")
        longest >>= 1
    rows = cells.filter("pos = 0").select("row", "id", "sha").join(parts, "row")
    groups = rows.groupBy("name").agg(F.max(F.struct("id", "row")).alias("keep"),
                                      F.count("*").alias("group_size"))
    return rows.join(groups, "name").select(
        F.col("id").alias(id_col), F.col("keep.id").alias("keep_id"), "group_size",
        (F.col("row") == F.col("keep.row")).alias("kept"), F.col("sha").alias("text_sha256"))


def document_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of equal documents and which row of each stays."""
    return exact_duplicates(read_corpus(spark, sf_dir))
