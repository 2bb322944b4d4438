"""Result files: single CSVs, headerless part folders, formatted CSVs and reports.

Only aggregated results reach these writers, so funnelling one result into one
output file (one task) is bounded by the number of groups, never by the input.
Order is carried by a ``position`` column and restored inside the single
partition with ``sortWithinPartitions``, which sorts without another shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voltaframe.functions.formatting import format_fixed2
from voltaframe.storage import write_one_file


def fixed_line(key: str, measures: Sequence[str]):
    """'key,m1,m2[,m3]' with two-decimal measures; the key text is unchanged."""
    return F.concat_ws(",", F.col(key), *(format_fixed2(m) for m in measures))


def write_single_csv(result: DataFrame, folder: str, header: Sequence[str], columns: Sequence[str]) -> None:
    """One UTF-8 CSV part file with a header, rows in position order, replacing the folder.

    Doubles are written in Java's shortest round-trip form, so they read back as
    the same double; keys with commas or quotes are quoted with doubled quotes,
    and white space around keys is kept.
    """
    renamed = [F.col(c).alias(h) for c, h in zip(columns, header)]
    (
        result.repartition(1)
        .sortWithinPartitions("position")
        .select(*renamed)
        .write.mode("overwrite")
        .option("header", True)
        .option("escape", '"')
        .option("encoding", "UTF-8")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(folder)
    )


def read_single_csv(spark: SparkSession, folder: str, header: Sequence[str]) -> DataFrame:
    """Read a folder written by :func:`write_single_csv` with row numbers (1 = first row)."""
    schema = ", ".join(f"c{i} string" for i in range(len(header)))
    lines = read_text_lines(spark, folder)
    data = lines.filter(F.col("line_no") > 1)
    parsed = data.select(
        F.col("line_no"),
        F.from_csv(
            "line", schema, {"escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
        ).alias("r"),
    )
    return parsed.select(
        (F.col("line_no") - 1).cast("int").alias("row_no"),
        *(F.col(f"r.c{i}").alias(h) for i, h in enumerate(header)),
    )


def write_text_parts(lines: DataFrame, folder: str) -> None:
    """Headerless text parts in position order; fails if the folder exists.

    ``orderBy`` range-partitions the lines, so part files read in name order
    hold the lines in order.
    """
    lines.orderBy("position").select("line").write.mode("errorifexists").text(folder)


def write_formatted_csv(lines: DataFrame, path: str, header: Sequence[str]) -> None:
    """A CSV file of unquoted two-decimal lines under a header, replacing an earlier one."""
    body = lines.select(F.lit(1).alias("_part"), F.col("position").cast("long").alias("_pos"), "line")
    head = lines.sparkSession.createDataFrame([(0, 0, ",".join(header))], "_part int, _pos long, line string")
    write_one_file(head.unionByName(body).repartition(1).sortWithinPartitions("_part", "_pos").select("line"), path)


def report_lines(spark: SparkSession, sections: Sequence[tuple[str, str, DataFrame]]) -> DataFrame:
    """Rows (section, part, position, line) of a report: per section a title, a
    header and its lines, with one blank line between sections."""
    parts = []
    for i, (title, header, lines) in enumerate(sections):
        head = [(i, 0, 0, title), (i, 1, 0, header)]
        if i < len(sections) - 1:
            head.append((i, 3, 0, ""))
        parts.append(spark.createDataFrame(head, "section int, part int, position long, line string"))
        parts.append(
            lines.select(
                F.lit(i).alias("section"),
                F.lit(2).alias("part"),
                F.col("position").cast("long").alias("position"),
                "line",
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def write_report(spark: SparkSession, sections: Sequence[tuple[str, str, DataFrame]], path: str) -> None:
    """One plain-text report file with a titled section per result, replacing an earlier one."""
    lines = report_lines(spark, sections).repartition(1).sortWithinPartitions("section", "part", "position")
    write_one_file(lines.select("line"), path)


def read_text_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of a text file, or of the part files of a folder, numbered from 1 across parts in name order.

    Each part file is read whole and split, so numbering inside a file is exact;
    a part's offset is the line count of the parts before it, a window over one
    row per part file.
    """
    files = spark.read.text(folder, wholetext=True).select(
        F.element_at(F.split(F.input_file_name(), "/"), -1).alias("part"),
        F.split(F.regexp_replace("value", r"\n\z", ""), "\n", -1).alias("lines"),
        (F.col("value") == F.lit("")).alias("empty"),
    ).withColumn("lines", F.when(F.col("empty"), F.array().cast("array<string>")).otherwise(F.col("lines")))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = files.select("part", F.size("lines").alias("n")).select(
        "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset")
    )
    exploded = files.select("part", F.posexplode("lines").alias("pos", "line"))
    return exploded.join(F.broadcast(offsets), "part").select(
        (F.col("offset") + F.col("pos") + F.lit(1)).cast("int").alias("line_no"), "line"
    )
