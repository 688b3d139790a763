"""Small documents that the tests build; all text is made up for them."""

from pyspark.sql import types as T

SCHEMA = T.StructType([T.StructField("doc_id", T.LongType()), T.StructField("text", T.StringType()),
                       T.StructField("id", T.StringType()), T.StructField("name", T.StringType())])


def docs_of(spark, texts, ids=None, parts=3):
    """A documents table with columns whose names an operator might use itself."""
    ids = range(len(texts)) if ids is None else ids
    rows = [(i, t, f"x{n}", None) for n, (i, t) in enumerate(zip(ids, texts))]
    return spark.createDataFrame(rows, SCHEMA).repartition(parts)


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


ODD_TEXTS = [None, "", " ", "  two  spaces  ", "a", "word " * 3000, " lead and trail ", "tab\tand\nline\r\n end",
             "marks ▁ here ▁▁ x▁ y", "<|endoftext|> <s> </s> <unk> in text", "naïve café Ως İstanbul ﬁ ½", "no break　wide",
             "x" * 5000, "日本語 のテキスト です", "emoji 👩‍👩‍👧 🎉!!", "é ́x", "it's we'll THEY'RE 12,345.67 ..!! ?", "​ zero ﻿ width"]
