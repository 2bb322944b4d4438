"""The small edge extract used by several tests, built in the tests themselves.

All names and values are made up for the tests. Rows follow the 73-field
extract layout; only the used fields are filled.
"""

from __future__ import annotations

HEADER_NAMES = ["COMMUNITY AREA NAME", "CENSUS BLOCK", "BUILDING TYPE"] + [f"COL {i}" for i in range(3, 73)]
HEADER_NAMES[16] = "TOTAL KWH"
HEADER_NAMES[31] = "TOTAL THERMS"
HEADER_NAMES[63] = "TOTAL POPULATION"
HEADER_NAMES[66] = "AVERAGE BUILDING AGE"
HEADER = ",".join(HEADER_NAMES)

# (community, building_type, kwh, therms, population, building_age); None is an empty field.
EDGE_ROWS = [
    ("Alpha", "Residential", "1000", "100", "50", "45"),
    ("Alpha", "Residential", "1000", "100", "50", "45"),
    ("Alpha", "Commercial", "4000", "400", "20", "9.99"),
    ("O'Hare", "Commercial", "3000", "50", None, "10"),
    ("Oakland", "Industrial", "500", "10", "0", "0"),
    ("Oakland", "Residential", "-100", "30", "10", "-0.5"),
    (None, "Residential", "1", "1", "1", "1"),
    ("Alpha", None, "1", "1", "1", "1"),
    ("Alpha", "Residential", None, "1", "1", "1"),
    ("Alpha", "Residential", "1", None, "1", "1"),
    ("Alpha", "Residential", "1", "1", "1", None),
]


def extract_line(community, building_type, kwh, therms, population, age, width=73):
    fields = [""] * width
    fields[0] = community or ""
    fields[1] = "990310000000001"
    fields[2] = building_type or ""
    fields[16] = kwh or ""
    fields[31] = therms or ""
    fields[63] = population or ""
    if width > 66:
        fields[66] = age or ""
    return ",".join(fields)


def edge_lines() -> list[str]:
    lines = [HEADER] + [extract_line(*r) for r in EDGE_ROWS]
    lines.append(extract_line("Alpha", "Residential", "1", "1", "1", None, width=66))
    lines.append(HEADER)
    return lines


def lines_frame(spark, lines: list[str], source_file: str = "edge.csv"):
    rows = [(i + 1, source_file, i + 1, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "line_id bigint, source_file string, line_no int, line string")


def records_frame(spark, rows):
    """usage_records-shaped rows (only the columns the typed profile reads)."""
    data = [
        (i + 1, f"2011-01-0{1 + i % 9} 00:00:00", c, t, k, th, float(p) if p else None, float(a) if a else None)
        for i, (c, t, k, th, p, a) in enumerate(rows)
    ]
    df = spark.createDataFrame(
        data,
        "record_id bigint, loaded_at string, community_area_name string, building_type string, "
        "total_kwh string, total_therms string, total_population double, average_building_age double",
    )
    return df.withColumn("loaded_at", df["loaded_at"].cast("timestamp"))
