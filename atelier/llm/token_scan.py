"""Token counts of documents in flat token files that have no index.

A file holds the ids of one document after another as little-endian numbers of
four bytes, or two where the vocabulary allows, each document closed by an
end-of-document id. Padding fills up the last place of each block and the end
of the file. Spark deals the blocks of a file out to many tasks, which
search them for that id with vector operations. A document may begin blocks
before the one that closes it, so a running maximum over one row per block
gives each block the last end before it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from atelier.llm.tokens import encoder
from atelier.llm.words import save
from atelier.session import run_folder

SEPARATOR = 50256
PADDING = (1 << 24) - 1
SHORT_PADDING = (1 << 16) - 1
BLOCK_TOKENS = 1 << 16

_BLOCKS = "org.apache.spark.input.FixedLengthBinaryInputFormat"


def _padding(width: int) -> int:
    return {2: SHORT_PADDING, 4: PADDING}[width]


def _encode(vocabulary: str | None, block: int, width: int):
    kind, padding = f"<u{width}", _padding(width)

    def rows(values: list[bytes], part: str) -> pa.RecordBatch:
        return pa.record_batch([pa.array(values, pa.binary()), pa.array([part] * len(values))], ["value", "part"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # the closing id must not occur inside a document
        encode, end = encoder(vocabulary).ordinary_ids, np.array([SEPARATOR], "<u4").tobytes()
        # the writer closes each block with the padding id
        size, held, document = width * (block - 1), bytearray(), 0
        for batch in batches:
            names = []
            for name, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
                ids = np.frombuffer(encode(text.as_py()) + end, "<u4")
                if ids.max() >= padding:
                    raise ValueError(f"token files of {width} bytes an id hold ids below {padding}")
                held += ids.astype(kind).tobytes()
                names.append((f"{document}" if name is None else f"{document}:{name}").encode())
                document += 1
                whole = len(held) - len(held) % size
                for at in range(0, whole, size):
                    yield rows([bytes(held[at : at + size])], "ids")
                del held[:whole]
            yield rows(names, "names")
        if held:
            yield rows([bytes(held) + np.full((size - len(held)) // width, padding, kind).tobytes()], "ids")

    return run


def write_tokens(
    docs: DataFrame, path: str, text: str = "text", vocabulary: str | None = None, block: int = BLOCK_TOKENS, width: int = 4
) -> DataFrame:
    """Write the ids of all documents to flat files in a folder, and return where each document is.

    The result has ``file`` (number), ``document`` (from 0 in its file) and
    ``doc_id``. A null or empty text is its closing id alone. Rows that repeat
    an id are documents of their own. An empty table gives no ids. Texts are
    not moved: each partition becomes a file, and the task that writes it
    lists its documents beside it. ``width`` is the number of bytes an id
    takes, 2 or 4.
    """
    close = np.array([_padding(width)], f"<u{width}").tobytes()
    lines = {"lineSep": close.decode("latin-1"), "encoding": "ISO-8859-1"}
    named = docs.select(F.col("doc_id").cast("string").alias("doc_id"), F.col(text).alias("text"))
    ids = named.mapInArrow(_encode(vocabulary, block, width), "value binary, part string")
    # a table without rows still gives a file
    blank = docs.sparkSession.range(1, numPartitions=1).select(F.lit(close * (block - 1)).alias("value"), F.lit("ids").alias("part"))
    blank = blank.union(blank.select(F.lit(b"").alias("value"), F.lit("names").alias("part")))
    rows = ids.union(blank).select(F.col("value").cast("string").alias("value"), "part")
    rows.write.partitionBy("part").options(**lines, maxRecordsPerFile=0).text(path)
    names = docs.sparkSession.read.options(**lines).text(f"{path}/part=names").filter("value <> ''")
    doc_id = F.when(F.col("value").contains(":"), F.expr("substr(value, instr(value, ':') + 1)")).cast(docs.schema["doc_id"].dataType)
    place = F.substring_index("value", ":", 1).cast("long")
    return names.select(_file_number(F.input_file_name()).alias("file"), place.alias("document"), doc_id.alias("doc_id"))


def _find_ends(number: int, content: bytes, width: int) -> tuple[int, int, list[int]]:
    """A block's number, how many ids it holds, and the places after each separator among them."""
    ids = np.frombuffer(content, f"<u{width}")
    return number, int(np.count_nonzero(ids != _padding(width))), (np.flatnonzero(ids == SEPARATOR) + 1).tolist()


def _scan_blocks(spark: SparkSession, path: str, block: int, width: int = 4) -> DataFrame:
    """One row per block of all token files of a folder, read in ranges: ``file``, ``block``, ``stop`` and ``ends`` within it."""
    key, value = "org.apache.hadoop.io.LongWritable", "org.apache.hadoop.io.BytesWritable"
    blocks = spark.sparkContext.newAPIHadoopFile(f"{path}/{{part-*,part=ids/part-*}}", _BLOCKS, key, value, conf={f"{_BLOCKS}.recordLength": str(width * block)})
    found = blocks.map(lambda b: _find_ends(b[0], b[1], width))
    rows = spark.createDataFrame(found, "block long, stop long, ends array<long>", verifySchema=False)
    return rows.select(_file_number(F.input_file_name()).alias("file"), "block", "stop", "ends")


def _file_number(path: Column) -> Column:
    return F.regexp_extract(path, r"part-(\d+)[^/]*$", 1).cast("int")


def count_tokens(spark: SparkSession, path: str, block: int = BLOCK_TOKENS, width: int = 4) -> DataFrame:
    """One row per document in a folder of token files: ``file``, ``document`` (from 0), ``start``, ``n_tokens``.

    ``block`` and ``width`` are those the files were written with. ``start``
    is the number of ids before the document in its file. ``n_tokens`` leaves the
    closing id out. Ids after a file's last separator are a document too, with
    ``closed`` false. Files without ids give no rows.
    """
    found = save(spark, _scan_blocks(spark, path, block, width), "separators")
    order = Window.partitionBy("file").orderBy("block")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    placed = found.withColumn("at", F.coalesce(F.sum("stop").over(before), F.lit(0)))
    blocks = placed.select("file", "block", (F.col("at") + F.col("stop")).alias("stop"), F.transform("ends", lambda e: e + F.col("at")).alias("ends"))
    stitched = blocks.withColumns(
        {
            "begin": F.coalesce(F.max(F.array_max("ends")).over(before), F.lit(0)),
            "first": F.coalesce(F.sum(F.size("ends")).over(before), F.lit(0)),
            "last": F.lead("block").over(order).isNull(),
        }
    )
    # an unfinished document at the end of the file gets an end of its own
    open_end = F.col("last") & (F.coalesce(F.array_max("ends"), F.col("begin")) < F.col("stop"))
    stops = F.concat("ends", F.when(open_end, F.array(F.col("stop") + 1)).otherwise(F.array().cast("array<bigint>")))
    starts = F.concat(F.array("begin"), "ends")
    each = stitched.select("file", "first", "stop", F.posexplode(F.arrays_zip(stops.alias("end"), F.slice(starts, 1, F.size(stops)).alias("start"))).alias("i", "d"))
    return each.select(
        "file", (F.col("first") + F.col("i")).alias("document"), F.col("d.start").alias("start"),
        (F.col("d.end") - F.col("d.start") - 1).alias("n_tokens"), (F.col("d.end") <= F.col("stop")).alias("closed"),
    )


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Write a corpus folder's documents as flat token files and count the tokens of each from the files alone."""
    path = run_folder(spark, "token-files")
    # the vocabulary's 50,257 ids fit into two bytes
    places = write_tokens(spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text"), path, width=2)
    return places.join(count_tokens(spark, path, width=2), ["file", "document"]).select("doc_id", "n_tokens", "file", "document", "start", "closed")
