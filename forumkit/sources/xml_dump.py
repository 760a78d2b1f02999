"""One-record-per-line XML dumps (users, comments or posts exports) as tables.

Spark's own XML source is not used: it decodes entities, trims values and does not split one
large file across tasks, while a line-oriented read splits any uncompressed file.

A record's attribute value may hold a raw newline, so one record can span several physical
lines of a file.  ``read_xml_dump_text`` rebuilds the logical lines: while a record holds an odd
number of quotes, the next physical line belongs to it, unless that line begins with '<', which
a value can't hold.  So a record cut off inside a value harms no other.
"""

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from forumkit.functions import attr_map, attr_names, attr_values, is_row_line


def scan_xml_rows(lines: DataFrame, line_col: str = "line", keep=("line_no",)) -> DataFrame:
    """Record lines of a dump with their attribute maps: ``*keep, raw, attrs``.

    Declaration, root, blank, comment and cut-off lines are dropped.  ``raw`` is the line as
    stored, a trailing carriage return included.
    """
    raw = F.col(line_col)
    names, values = attr_names(raw), attr_values(raw)
    keep = [k for k in keep if k in lines.columns]
    return (lines.where(is_row_line(raw))
            .select(*keep, raw.alias("raw"), attr_map(names, values).alias("attrs")))


def physical_lines(spark: SparkSession, paths) -> DataFrame:
    """``file, block, pos, value`` for each physical line; (block, pos) orders a file's lines.

    Lines split only at '\\n', so a carriage return before it stays part of the line; a
    byte-order mark at the start of a file is dropped by the line reader.  Gzip
    files are decompressed by their extension and read one task per file; uncompressed files
    split into blocks read in parallel.
    """
    if isinstance(paths, str):
        paths = [paths]
    return (spark.read.option("lineSep", "\n").text(list(paths))
            .select(F.col("_metadata.file_path").alias("file"),
                    F.col("_metadata.file_block_start").alias("block"),
                    F.monotonically_increasing_id().alias("pos"), "value"))


# Physical lines whose broken records are put together at a time.
SLICE_LINES = 4096


def logical_lines(physical: DataFrame) -> DataFrame:
    """Join physical lines that lie inside one quoted value: ``file, start_block, start_pos,
    line``, where (file, start_block, start_pos) orders the logical lines.

    Lines that begin with '<' and leave no value open pass straight through.  The others are
    gathered by slices of ``SLICE_LINES`` lines; a gap in their positions shows where a complete
    line stood between them.  A table with one row per slice tells each slice which record the
    slices before it left open, so a record may cross slices and file splits.
    """
    value = F.col("value")
    odd = (F.length(value) - F.length(F.replace(value, F.lit('"'), F.lit("")))) % 2 == 1
    opens = is_row_line(value) & odd
    complete = value.rlike(r"^\s*<") & ~opens
    whole = physical.where(complete).select(
        "file", F.col("block").alias("start_block"), F.col("pos").alias("start_pos"), F.col("value").alias("line"))

    keys = ["file", "block", "slice"]
    place = F.struct("block", "pos")
    nowhere = F.lit(None).cast("bigint")
    nowhere = F.struct(nowhere.alias("block"), nowhere.alias("pos"))
    piece = F.struct("pos", "value", odd.alias("odd"), opens.alias("opens"))
    slices = (physical.withColumn("slice", F.floor(F.col("pos") / SLICE_LINES)).groupBy(*keys)
              .agg(F.min("pos").alias("first"), F.max("pos").alias("last"),
                   F.collect_list(F.when(~complete, piece)).alias("pieces")))
    pieces = slices.select(*keys, "first", "last", F.explode_outer("pieces").alias("piece")).select(
        *keys, "first", "last", "piece.*")
    in_slice = Window.partitionBy(*keys).orderBy("pos")
    follows = F.coalesce(F.lag("pos").over(in_slice) == F.col("pos") - 1, F.col("pos") == F.col("first"))
    pieces = pieces.withColumn("_follows", follows).withColumn("_open", F.last(
        F.when(F.col("opens"), place).when(~F.col("_follows"), nowhere),
        True).over(in_slice.rowsBetween(Window.unboundedPreceding, 0)))
    # What a slice leaves open: nothing if it ends in a complete line, null if all of it only
    # goes on with what came before.
    left = pieces.groupBy(*keys).agg(
        F.when(F.max("pos") == F.max("last"), F.max_by("_open", "pos")).otherwise(nowhere).alias("_left"))
    earlier = Window.partitionBy("file").orderBy("block", "slice").rowsBetween(Window.unboundedPreceding, -1)
    carried = left.select(*keys, F.last("_left", True).over(earlier).alias("_carried"))
    record = F.coalesce("_open", "_carried")
    broken = (pieces.where(F.col("pos").isNotNull()).join(carried, keys)
              .withColumn("_record", F.when(record["pos"].isNotNull(), record).otherwise(place))
              .groupBy("file", "_record")
              .agg(F.array_sort(F.collect_list(F.struct("block", "pos", "value", "odd"))).alias("parts")))
    # The next odd line closes the value; lines after it stand for themselves.
    closing = F.array_position(F.transform(F.slice("parts", F.lit(2), F.size("parts")), lambda p: p["odd"]), True)
    end = F.when(closing == 0, F.size("parts")).otherwise(closing + 1).cast("int")
    line = F.array_join(F.transform(F.slice("parts", F.lit(1), end), lambda p: p["value"]), "\n")
    rest = F.transform(F.slice("parts", end + 1, F.size("parts")), lambda p: F.struct(
        p["block"].alias("start_block"), p["pos"].alias("start_pos"), p["value"].alias("line")))
    joined = F.struct(F.col("_record.block").alias("start_block"), F.col("_record.pos").alias("start_pos"),
                      line.alias("line"))
    return whole.unionByName(broken.select("file", F.inline(F.concat(F.array(joined), rest))))


def read_xml_dump_text(spark: SparkSession, paths) -> DataFrame:
    """Logical lines of dump files as ``file, start_block, start_pos, line``."""
    return logical_lines(physical_lines(spark, paths))
