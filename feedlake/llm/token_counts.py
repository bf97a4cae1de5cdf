"""Counts the tokens of every document in flat token files that have no index.

Such a file is a row of token ids of fixed width, where one id ends a document. The files of a folder, in order of name,
are one stream, and documents may run on from one block or file to the next. Each block is searched for the separator in
one vectorised pass and reports the lengths between separators. A prefix scan over the blocks' separator counts
says which document each block begins in, and lengths of the same document are added up.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedlake.session import ensure_checkpoint_dir


def separator_gaps(tokens: np.ndarray, separator: int) -> np.ndarray:
    """The number of tokens before, between and after the separators of a block."""
    return np.diff(np.flatnonzero(tokens == separator), prepend=-1, append=len(tokens)).astype(np.int32) - 1


def count_tokens(spark: SparkSession, folder: str, separator: int, dtype: str = "<u2", block: int = 1 << 20) -> DataFrame:
    """Per document of the token files in ``folder``: its ``position`` in the stream from 0, ``n_tokens`` without the
    separator, and whether it was ``ended`` by one, which only the last document may lack.

    ``dtype`` is the ids' NumPy type. Tasks read ``block`` tokens at a time, so files may have any size; the folder's
    storage must be one that pyarrow can open. Files whose size is no multiple of the ids' width raise an error. No
    files, or empty ones, have no documents.
    """
    size = block * np.dtype(dtype).itemsize

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for path, number in (row for batch in batches for row in batch.itertuples(index=False)):
            # Hadoop writes file:/folder and s3a://bucket; pyarrow takes /folder and s3://bucket.
            storage, name = fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", re.sub("^file:/+", "/", path)))
            with storage.open_input_file(name) as file:
                tokens = np.frombuffer(file.read_at(size, number * size), dtype)
            yield pd.DataFrame({"path": [path], "block": [number], "lengths": [separator_gaps(tokens, separator)]})

    ensure_checkpoint_dir(spark)
    files = spark.read.format("binaryFile").load(folder).where("length > 0")
    places = files.select("path", F.explode(F.sequence(F.lit(0), F.floor((F.col("length") - 1) / size))).alias("block"))
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    blocks = places.repartition(tasks, "path", "block").mapInPandas(scan, "path string, block long, lengths array<int>").checkpoint()
    # The scan: separators before each block within its file, then before each file.
    ended = F.size("lengths").cast("long") - 1
    in_file = F.sum(ended).over(Window.partitionBy("path").orderBy("block")) - ended
    totals = blocks.groupBy(F.col("path").alias("of")).agg(F.sum(ended).alias("n"))
    before = totals.select(
        "of", (F.sum("n").over(Window.orderBy("of")) - F.col("n")).alias("before"), F.sum("n").over(Window.partitionBy()).alias("all")
    )
    placed = blocks.withColumn("first", in_file).join(before, F.col("path") == F.col("of"))
    pieces = placed.select("all", (F.col("before") + F.col("first")).alias("first"), F.posexplode("lengths").alias("k", "n"))
    documents = pieces.groupBy((F.col("first") + F.col("k")).alias("position")).agg(F.sum("n").alias("n_tokens"), F.first("all").alias("all"))
    found = documents.select("position", "n_tokens", (F.col("position") < F.col("all")).alias("ended"))
    return found.where("ended or n_tokens > 0")
