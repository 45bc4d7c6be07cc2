"""Tests for reading trip files and the zone lookup, and preparing and reading CSV deliveries."""

from __future__ import annotations

import csv
import re
from collections import Counter
from itertools import product
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.awkward import LEGACY_TRIPS_SCHEMA, NAN
from tests.support import (
    assert_same_rows,
    df_from_records,
    df_from_tuples,
    make_trip,
    collect_tuples,
    write_parquet,
)
from tripmart.plans import loading
from tripmart.runtime import session_setting
from tripmart.schemas import PROCESSED_FIELDS, RAW_TRIPS, TAXI_ZONES
from tripmart.sources import folder
from tripmart.sources.deliveries import (
    number_lines,
    parse_lines,
    read_delivery,
    read_foreign_csv,
    read_line_table,
    write_delivery,
)
from tripmart.sources.trips import read_trip_history, read_trips
from tripmart.sources.zones import read_zones
from tripmart.warehouse import prepare, staging


def read_output_text(path: str) -> str:
    (file,) = Path(path).glob("*.csv")
    return file.read_bytes().decode()


def test_history_reads_mixed_schemas_and_column_casing(spark, tmp_path):
    write_parquet(tmp_path / "2025-06.parquet", [make_trip(1)], RAW_TRIPS)
    write_parquet(tmp_path / "2025-07" / "part.parquet", [make_trip(2)], RAW_TRIPS)
    legacy_trips = [
        make_trip(3, passenger_count=2.7, ratecodeid=NAN),
        make_trip(4, vendorid=2**31, ratecodeid=-0.5),
    ]
    write_parquet(
        tmp_path / "2024-06.parquet",
        [
            {name.upper(): value for name, value in record.items()}
            for record in legacy_trips
        ],
        {name.upper(): dtype for name, dtype in LEGACY_TRIPS_SCHEMA.items()},
    )

    history = read_trip_history(
        spark, f"{tmp_path}/202*", f"{tmp_path}/2025-06.parquet"
    )

    assert history.dtypes == [("layout", "string"), *RAW_TRIPS.items()]
    columns = (
        "layout",
        "vendorid",
        "passenger_count",
        "ratecodeid",
        "cbd_congestion_fee",
    )
    assert collect_tuples(history.orderBy("trip_id"), *columns) == [
        ("current", 2, 1, 1, 0.0),
        ("current", 2, 1, 1, 0.0),
        ("legacy", 2, 2, None, None),
        ("legacy", None, 1, 0, None),
    ]


def test_mixed_schema_directory_reads_same_as_glob(spark, tmp_path):
    input_dir = tmp_path / "trip files"
    schema_without_fee = {
        name: dtype for name, dtype in RAW_TRIPS.items() if name != "cbd_congestion_fee"
    }
    write_parquet(
        input_dir / "2023 [old].parquet",
        [make_trip(1, passenger_count=2.0)],
        LEGACY_TRIPS_SCHEMA,
    )
    write_parquet(input_dir / "2024.parquet", [make_trip(2)], schema_without_fee)
    write_parquet(
        input_dir / "2025.parquet", [make_trip(3, cbd_congestion_fee=0.75)], RAW_TRIPS
    )

    history = read_trip_history(spark, str(input_dir))

    assert sorted(
        collect_tuples(history, "trip_id", "layout", "cbd_congestion_fee")
    ) == [
        (1, "legacy", None),
        (2, "legacy", None),
        (3, "current", 0.75),
    ]
    assert_same_rows(history, read_trip_history(spark, f"{input_dir}/*.parquet"))


def test_reads_partition_column_from_path(spark, tmp_path):
    schema = {name: dtype for name, dtype in RAW_TRIPS.items() if name != "file_month"}
    write_parquet(tmp_path / "file_month=2025-06" / "a.parquet", [make_trip(1)], schema)
    assert collect_tuples(
        read_trips(spark, str(tmp_path)), "trip_id", "file_month"
    ) == [(1, "2025-06")]


def test_job_count_stays_bounded_as_file_count_grows(spark, tmp_path):
    def count_jobs(num_files: int) -> int:
        input_dir = tmp_path / str(num_files)
        context = spark.sparkContext
        for n in range(num_files):
            write_parquet(input_dir / f"{n}.parquet", [make_trip(n)], RAW_TRIPS)
        context.setLocalProperty("spark.jobGroup.id", str(input_dir))
        read_trips(spark, f"{input_dir}/*")
        context.setLocalProperty("spark.jobGroup.id", None)
        return len(context.statusTracker().getJobIdsForGroup(str(input_dir)))

    assert count_jobs(2) <= 1 and count_jobs(60) <= 3


def test_raises_when_path_matches_no_files(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="nowhere"):
        read_trips(spark, f"{tmp_path}/nowhere*")


def test_reads_and_repairs_csv_zone_lookup(spark, tmp_path):
    path = tmp_path / "zones.csv"
    path.write_bytes(
        '"LocationID","Borough","Zone","service_zone"\r\n'
        '1,Corvane,"The ""Spindle"", north", Süd \r\n'
        '2,Unknown,N/A,"two\nlines"\r\n'
        "3,,Beyond,N/A\r\n".encode()
    )
    repaired = prepare.repair_zones(read_zones(spark, str(path)), outside="Beyond")

    assert collect_tuples(repaired) == [
        (1, "Corvane", 'The "Spindle", north', " Süd "),
        (2, "Unknown", "Unknown", "Unknown"),
        (3, "Beyond", "Beyond", "Beyond"),
    ]
    assert collect_tuples(
        prepare.repair_zones(repaired, outside="Beyond")
    ) == collect_tuples(repaired)


def test_delivery_format_and_counts(spark, awkward, tmp_path):
    overrides = {"tip_amount": NAN, "extra": None, "ratecodeid": 0}
    valid_trip = make_trip(1, "2025-03-09 02:30:00.9", pulocationid=4, **overrides)
    trips_path = write_parquet(
        tmp_path / "t.parquet",
        [valid_trip, make_trip(2, passenger_count=None)],
        RAW_TRIPS,
    )
    arguments = (spark, [trips_path], awkward.path("taxi_zones"), str(tmp_path / "out"))

    first = prepare.deliver_trips(*arguments)
    second = prepare.deliver_trips(*arguments)

    assert re.search(r"/trips_[0-9a-f]{8}$", first.path) and second.path != first.path
    assert first.row_counts == {"read": 2, "drawn": 2, "dropped": 1, "written": 1}
    assert read_output_text(first.path) == (
        ",".join(PROCESSED_FIELDS) + "\n"
        '"Curb Mobility, LLC",2025-03-09 02:30:00,2025-03-09 02:40:00,1,2.0,nan,N,Credit card,'
        "10.0,,0.0,,0.0,0.0,10.0,0.0,0.0,0.0,"
        'CORVANE,"The ""Spindle"", north",airports,Corvane,Côte d\'Évrenne,"Core Zone\r"\n'
    )


def test_skips_transforms_for_missing_columns(spark, awkward, tmp_path):
    missing_cols = (
        "trip_id",
        "vendorid",
        "store_and_fwd_flag",
        "pulocationid",
        "cbd_congestion_fee",
    )
    schema = {
        name: dtype for name, dtype in RAW_TRIPS.items() if name not in missing_cols
    }
    trips_path = write_parquet(
        tmp_path / "t.parquet", [make_trip(1), make_trip(2)], schema
    )

    delivery = prepare.deliver_trips(
        spark, [trips_path], awkward.path("taxi_zones"), str(tmp_path / "out"), limit=1
    )

    assert not {*missing_cols, "pu_zone"} & set(delivery.prepared.columns)
    (record,) = csv.DictReader(read_output_text(delivery.path).split("\n"))
    assert (record["vendorid"], record["pu_zone"], record["do_borough"]) == (
        "",
        "",
        "Corvane",
    )


def test_csv_round_trip_matches_direct_staging(spark, awkward, tmp_path):
    delivery = prepare.deliver_trips(
        spark, [awkward.path("raw_trips")], awkward.path("taxi_zones"), str(tmp_path)
    )
    assert_same_rows(
        staging.stage_processed_trips(read_delivery(spark, delivery.path), keep=[]),
        staging.stage_trips(awkward.raw(), awkward.zones(), keep=[]),
    )


def test_malformed_line_does_not_affect_other_lines(spark, tmp_path):
    # Synthetic test data; some lines are deliberately malformed.
    (tmp_path / "a.csv").write_bytes(
        b'header\r\n"open,1\r\n"a, ""b""",\\ 2\r\nx"y,3\r\n'
    )
    (tmp_path / "b.csv").write_bytes(b'skipped,0\n#c\rd,4\n"",5' + b",z" * 30)

    lines = read_foreign_csv(spark, str(tmp_path))

    assert Counter(
        collect_tuples(lines, "well_formed", *PROCESSED_FIELDS[:2], "do_service_zone")
    ) == {
        (False, None, None, None): 2,
        (True, 'a, "b"', "\\ 2", None): 1,
        (True, "#cd", "4", None): 1,
        (True, None, "5", "z"): 1,
    }


def test_skips_only_first_line_of_each_file(spark, tmp_path):
    (tmp_path / "a.csv").write_text("\nfirst\n\nsecond\n")
    (tmp_path / "b.csv").write_text("header\nheader\n")
    (tmp_path / "c.csv").write_text("")

    vendors = collect_tuples(read_foreign_csv(spark, str(tmp_path)), "vendorid")

    assert Counter(vendors) == {
        ("first",): 1,
        (None,): 1,
        ("second",): 1,
        ("header",): 1,
    }


def test_csv_read_in_splits_matches_line_table(spark, awkward, tmp_path):
    table_path = awkward.path("processed_lines")
    lines = pq.read_table(table_path).sort_by("line_no").to_pylist()
    lines = [line for line in lines if "\n" not in line["line_text"]]
    for name in {line["file_name"] for line in lines}:
        data_lines = [
            line for line in lines if line["file_name"] == name and line["line_no"] != 1
        ]
        text = "".join(line["line_text"] + "\n" for line in data_lines)
        (tmp_path / name).write_bytes(f"header\n{text}".encode())
    expected = read_line_table(spark, table_path)
    expected = expected.where(
        expected.line_id.isin([line["line_id"] for line in lines])
    )

    with session_setting(spark, "spark.sql.files.maxPartitionBytes", "20k"):
        actual = read_foreign_csv(spark, str(tmp_path))
        assert_same_rows(actual, expected.drop("line_id", "file_name"))


def test_skips_headers_and_numbers_lines_across_splits_without_python_udfs(
    spark, tmp_path
):
    lines_by_file = {
        f"{k}.csv": [f"line {n % 7}" * (n % 5) for n in range(k)] for k in (1, 3, 900)
    }
    for name, lines in lines_by_file.items():
        (tmp_path / name).write_text("".join(f"{line}\n" for line in lines))

    with session_setting(spark, "spark.sql.files.maxPartitionBytes", "1k"):
        parsed = read_foreign_csv(spark, str(tmp_path))
        numbered = number_lines(spark, str(tmp_path))

    assert not re.search(
        "Python|Arrow", parsed._jdf.queryExecution().executedPlan().toString()
    )
    assert parsed.rdd.getNumPartitions() > 10
    assert Counter(
        vendor or "" for (vendor,) in collect_tuples(parsed, "vendorid")
    ) == Counter(line for lines in lines_by_file.values() for line in lines[1:])
    assert sorted(
        (Path(name).name, *rest) for _, name, *rest in collect_tuples(numbered)
    ) == [
        (name, *line)
        for name, lines in lines_by_file.items()
        for line in enumerate(lines, 1)
    ]


def test_footers_are_read_on_executors_with_arrow_or_fall_back_to_hadoop(
    spark, tmp_path, monkeypatch
):
    schemas = [RAW_TRIPS, RAW_TRIPS | {"vendorid": "bigint"}, {"trip_id": "bigint"}]
    for n in range(9):
        write_parquet(
            tmp_path / "a b%20#" / f"{n}.parquet", [make_trip(n)], schemas[n % 3]
        )
    hadoop_files = []
    original_reader = folder._layouts_through_hadoop

    def record_hadoop_reads(spark, files):
        hadoop_files.extend(files)
        return original_reader(spark, files)

    def group_file_ids(path: str) -> list[list[int]]:
        groups = folder.group_by_schema(spark, [path])
        return [[int(Path(file).stem) for file in files] for files in groups]

    monkeypatch.setattr(folder, "_layouts_through_hadoop", record_hadoop_reads)
    spark.conf.set("fs.viewfs.mounttable.trips.link./landing", tmp_path.as_uri())

    assert (
        group_file_ids(str(tmp_path)) == [[0, 3, 6], [1, 4, 7], [2, 5, 8]]
        and hadoop_files == []
    )
    assert (
        group_file_ids("viewfs://trips/landing") == group_file_ids(str(tmp_path))
        and len(hadoop_files) == 9
    )


def generate_all_strings(alphabet: str, max_length: int) -> list[str]:
    return [
        "".join(chars)
        for n in range(max_length + 1)
        for chars in product(alphabet, repeat=n)
    ]


def test_parse_lines_matches_csv_grammar_for_all_short_lines(spark):
    field_pattern = r"""((?:"(?:[^"]|"")*"|[^",]*)),"""

    def parse_with_regex(line: str) -> tuple:
        is_well_formed = bool(re.fullmatch(f"(?:{field_pattern})*", f"{line},"))
        fields = re.findall(field_pattern, f"{line},") if is_well_formed else []
        values = [
            (f[1:-1].replace('""', '"') if f.startswith('"') else f) or None
            for f in fields
        ]
        return is_well_formed, *(values + [None] * 3)[:3]

    lines = generate_all_strings('a", \\\0', 5)
    parsed = parse_lines(df_from_tuples(spark, "line_text string", zip(lines)))

    assert collect_tuples(parsed, "well_formed", *PROCESSED_FIELDS[:3]) == list(
        map(parse_with_regex, lines)
    )


def test_csv_round_trip_preserves_all_short_labels(spark, tmp_path):
    labels = generate_all_strings('a", \\\0\r\n#', 4)[1:]
    labels_df = df_from_tuples(
        spark, "vendorid string, do_service_zone string", zip(labels, labels)
    )

    actual = read_delivery(spark, write_delivery(labels_df, str(tmp_path)))

    assert sorted(collect_tuples(actual, *labels_df.columns)) == sorted(
        zip(labels, labels)
    )


def test_every_trip_is_either_staged_or_rejected(spark, awkward):
    staged = staging.stage_trips(
        awkward.raw(), df_from_records(spark, [], TAXI_ZONES)
    ).select("trip_id")
    rejected = staging.rejected_trips(awkward.raw())

    assert set(RAW_TRIPS) < set(rejected.columns)
    assert_same_rows(
        staged.union(rejected.select("trip_id")), awkward.raw().select("trip_id")
    )


def test_trip_sample_has_expected_size_labels_and_distribution(spark, ordinary):
    sample = (
        loading.prepare_trip_sample(spark, ordinary.folder)
        .toPandas()
        .set_index("trip_id")
    )
    raw = ordinary.raw().toPandas().set_index("trip_id")
    prepared = prepare.prepare_trips(ordinary.raw(), ordinary.zones()).toPandas()

    assert len(sample) == 15_000 and sample.index.is_unique
    assert sample.kept.equals(raw.passenger_count.notna()[sample.index])
    labels = prepared.set_index("trip_id").reindex(sample.index)[
        ["vendorid", "pu_zone", "do_zone"]
    ]
    assert (
        sample.drop(columns="kept").fillna("-").values == labels.fillna("-").values
    ).all()
    for column in ("vendorid", "pulocationid", "file_month"):
        population_freq, sample_freq = (
            pdf[column].value_counts(True) for pdf in (raw, raw.loc[sample.index])
        )
        assert population_freq.sub(sample_freq, fill_value=0).abs().max() < 0.02
