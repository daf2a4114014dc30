"""Tests for CSV upload ingestion. File contents are synthetic, and some are deliberately malformed."""

import csv
import random

import pytest

from tallymart.plans import ingest
from tallymart.plans.ingest import load_uploads
from tallymart.queries import raw_sql
from tallymart.sources import uploads
from tallymart.sources.delivery import deliver_uploads
from tallymart.sources.extracts import Extracts
from tallymart.sources.folders import Folder
from tallymart.sources.uploads import UNKNOWN_SHOP, read_lines
from tallymart.sources.warehouse import Warehouse
from tallymart.streaming.layers import ingest_uploads
from tallymart.streaming.sink import drain
from tallymart.tables import LOADED_FILES, RAW, RECORD_FIELDS, REJECTED_LINES
from tests.support import at, to_row_multiset, make_df, run_sql, upload


def test_loads_valid_lines_unchanged_and_rejects_malformed_lines(warehouse, inbox):
    content = '\ufeffh1,h2,h3\r\n a ,"",\r"x,""y""",\\,#\n\n \na,b,c,d\n"a\nb",c,d'
    path = upload(inbox, 7, content, shop_id=3, uploaded_at="20240310T023000.25")
    metadata = (3, 7, at("2024-03-10 02:30:00.25"))

    records = [("h1", "h2", "h3"), (" a ", None, None), ('x,"y"', "\\", "#")]
    assert to_row_multiset(load_uploads(warehouse, inbox)) == to_row_multiset(
        [(*r, *metadata, path.name) for r in records]
    )
    rejected = [
        (" ", "too_few_fields"),
        ("a,b,c,d", "too_many_fields"),
        ('"a', "bad_quoting"),
        ('b",c,d', "bad_quoting"),
    ]
    assert to_row_multiset(warehouse.read(REJECTED_LINES)) == to_row_multiset(
        [(*metadata, *r, path.name) for r in rejected]
    )


def test_csv_writer_output_round_trips(warehouse, inbox):
    rng = random.Random(3)
    alphabet = '"", \t\\\0#\'aé😀\u2028\ufeff\uffff'
    records = [("first", "line", '"x' * 100_000)] + [
        tuple("".join(rng.choices(alphabet, k=rng.randrange(5))) for _ in range(3))
        for _ in range(5_000)
    ]
    for file_id, quoting in enumerate([csv.QUOTE_MINIMAL, csv.QUOTE_ALL]):
        with upload(inbox, file_id, "").open("w", encoding="utf-8", newline="") as file:
            csv.writer(file, quoting=quoting).writerows(records)

    expected = [tuple(field or None for field in record) for record in records]
    assert to_row_multiset(
        load_uploads(warehouse, inbox), *RECORD_FIELDS
    ) == to_row_multiset(expected * 2)


def test_strips_bom_only_at_start_of_file(warehouse, inbox):
    upload(inbox, 1, "\ufeff\ufeffa,b,c\n\ufeff,e,f")
    expected = [("\ufeffa", "b", "c"), ("\ufeff", "e", "f")]
    assert to_row_multiset(
        load_uploads(warehouse, inbox), *RECORD_FIELDS
    ) == to_row_multiset(expected)


def test_loads_each_file_once_including_late_arrivals(warehouse, inbox):
    assert load_uploads(warehouse, inbox).isEmpty()
    upload(inbox, 1, "a,b,c")
    assert to_row_multiset(
        load_uploads(warehouse, inbox), "file_id"
    ) == to_row_multiset([(1,)])
    assert load_uploads(warehouse, inbox).isEmpty()

    upload(inbox, 2, "a,b,c", uploaded_at="20200101T000000")
    upload(inbox, 3, "\n")
    (inbox / ".unfinished").write_text("a,b,c")
    assert to_row_multiset(
        load_uploads(warehouse, inbox), "file_id"
    ) == to_row_multiset([(2,)])
    assert to_row_multiset(warehouse.read(RAW), "file_id") == to_row_multiset(
        [(1,), (2,)]
    )
    assert to_row_multiset(warehouse.read(LOADED_FILES), "file_id") == to_row_multiset(
        [(1,), (2,), (3,)]
    )


def test_loads_from_hadoop_only_filesystem(spark, awkward_dir):
    deliver_uploads(
        Extracts(spark, awkward_dir).read("customer_files"),
        "viewfs://cluster/data/inbox",
    )
    warehouse = Warehouse(spark, "viewfs://cluster/data/warehouse")
    loaded_df = load_uploads(warehouse, "viewfs://cluster/data/inbox")
    assert to_row_multiset(loaded_df.drop("source_path")) == to_row_multiset(
        run_sql(raw_sql.RAW_CSV_LOAD, awkward_dir)
    )


def stream_uploads(warehouse, inbox):
    drain(ingest_uploads(warehouse, inbox, files_per_batch=6))


@pytest.mark.parametrize("load", [load_uploads, stream_uploads])
def test_arbitrary_filenames_are_loaded_or_rejected_with_reason(warehouse, inbox, load):
    (inbox / "shop=7").mkdir()
    supported_names = [
        "customers.csv",
        "shop=7/customers.csv",
        "顧客 (1).CSV",
        "a+b%20[1]{2}*#?",
        "x.txt",
    ]
    supported_names.append("20240105T010000_shop1_file1 (1).csv")
    invalid_metadata_name = "20241305T990000_shop99999999999999999999_file2.csv"
    unusable_files = {"export.csv.gz": "compressed", "at 10:30.csv": "colon_in_name"}
    for name in [*supported_names, invalid_metadata_name, *unusable_files]:
        (inbox / name).write_text("a,b,c\nshort")

    for _ in range(2):
        load(warehouse, inbox)
        loaded_names = [*supported_names, invalid_metadata_name]
        raw_table = warehouse.read(RAW).where("loaded_at IS NOT NULL").toArrow()
        assert to_row_multiset(raw_table, "source_path", "shop_id") == to_row_multiset(
            [(name, UNKNOWN_SHOP) for name in loaded_names]
        )
        assert len(to_row_multiset(raw_table, "file_id")) == len(loaded_names)
        load_log_df = warehouse.read(LOADED_FILES).drop(
            "inbox", "shop_id", "file_id", "loaded_at"
        )
        assert to_row_multiset(load_log_df) == to_row_multiset(
            [(name, "partial", 1, 1, None) for name in loaded_names]
            + [
                (name, "unusable", 0, 0, reason)
                for name, reason in unusable_files.items()
            ]
        )


def test_records_load_status_and_counts_for_every_file(warehouse, inbox):
    for file_id, content in enumerate(
        ["", "\n\n", "a,b,c\n" * 2, "short", "a,b,c\nshort"]
    ):
        upload(inbox, file_id, content)
    load_uploads(warehouse, inbox)
    load_log = to_row_multiset(
        warehouse.read(LOADED_FILES),
        "file_id",
        "status",
        "loaded_rows",
        "rejected_lines",
    )
    assert sorted(load_log.elements()) == [
        (0, "empty", 0, 0),
        (1, "empty", 0, 0),
        (2, "loaded", 2, 0),
        (3, "rejected", 0, 1),
        (4, "partial", 1, 1),
    ]


def test_lists_only_open_date_partitions_and_reads_only_new_files(
    warehouse, inbox, monkeypatch
):
    def upload_for_day(day_number, file_id):
        (inbox / f"2024-01-0{day_number}").mkdir(exist_ok=True)
        return upload(inbox / f"2024-01-0{day_number}", file_id, "a,b,c")

    *_, loaded_path = (
        upload_for_day(day_number, day_number) for day_number in (2, 3, 4, 5)
    )
    load_uploads(warehouse, inbox)
    listings = []

    def list_then_delete_loaded_file(*args):
        lines_df = read_lines(*args)
        listings.append({uri.split("/")[-2][-1] for uri in lines_df.inputFiles()})
        loaded_path.unlink()
        return lines_df

    for day_number, file_id in [(1, 11), (2, 12), (5, 15)]:
        upload_for_day(day_number, file_id)
    with monkeypatch.context() as patch:
        patch.setattr(ingest, "read_lines", list_then_delete_loaded_file)
        assert to_row_multiset(
            load_uploads(warehouse, inbox), "file_id"
        ) == to_row_multiset([(11,), (15,)])
    assert listings == [{"1", "4", "5"}]
    assert to_row_multiset(
        load_uploads(warehouse, inbox, reopen=True), "file_id"
    ) == to_row_multiset([(12,)])


@pytest.mark.parametrize("crowded_bitmap", [False, True])
def test_selects_new_files_without_collecting_paths(
    warehouse, inbox, monkeypatch, crowded_bitmap
):
    def forbid_path_collection(action):
        def wrapper(df):
            assert "source_path" not in df.columns
            return action(df)

        return wrapper

    upload(inbox, 0, "a,b,c")
    df_class = type(load_uploads(warehouse, inbox))
    for file_id in range(1, 60):
        upload(inbox, file_id, "a,b,c")
    (inbox / "broken.csv.gz").write_text("a,b,c")
    with monkeypatch.context() as patch:
        for name in ("collect", "toArrow", "toPandas", "toLocalIterator"):
            patch.setattr(
                df_class, name, forbid_path_collection(getattr(df_class, name))
            )
        if crowded_bitmap:
            patch.setattr(ingest, "_BITMAP_BYTES", 1)
        load_uploads(warehouse, inbox)
    assert to_row_multiset(warehouse.read(RAW), "file_id") == to_row_multiset(
        [(file_id,) for file_id in range(60)]
    )
    assert warehouse.read(LOADED_FILES).count() == 61


@pytest.mark.parametrize("bitmap_bytes", [1, 1 << 17])
def test_large_and_small_files_each_load_once(
    warehouse, inbox, monkeypatch, bitmap_bytes
):
    monkeypatch.setattr(uploads, "_SMALL_FILE_BYTES", 10)
    monkeypatch.setattr(ingest, "_BITMAP_BYTES", bitmap_bytes)
    (inbox / "broken.csv.gz").write_text("a,b,c\n" * 3)
    for file_ids in (range(20), range(20, 60)):
        for file_id in file_ids:
            upload(inbox, file_id, "a,b,c\n" * (1 + file_id % 2))
        load_uploads(warehouse, inbox)
    assert to_row_multiset(warehouse.read(RAW), "file_id") == {
        (n,): 1 + n % 2 for n in range(60)
    }


@pytest.fixture
def jvm_calls(spark, monkeypatch):
    """Return a function that counts a job's Py4J calls to the JVM, excluding object releases."""

    def count_calls(job, *job_args):
        client = spark.sparkContext._gateway._gateway_client
        commands = []
        original_send = client.send_command

        def send_spy(command, *args, **kwargs):
            commands.append(command)
            return original_send(command, *args, **kwargs)

        with monkeypatch.context() as patch:
            patch.setattr(client, "send_command", send_spy)
            job(*job_args)
        return sum(not command.startswith("m\n") for command in commands)

    return count_calls


def test_repeated_load_avoids_per_file_jvm_calls(warehouse, inbox, jvm_calls):
    call_counts = []
    for file_ids in (range(2), range(2, 400)):
        (inbox / "2024-01-05").mkdir(exist_ok=True)
        for file_id in file_ids:
            upload(inbox / "2024-01-05", file_id, "a,b,c")
        assert load_uploads(warehouse, inbox).count() == len(file_ids)
        call_counts.append(jvm_calls(load_uploads, warehouse, inbox))
    assert call_counts[1] - call_counts[0] < 100


def test_listing_avoids_per_directory_jvm_calls_and_tasks(
    spark, inbox, tmp_path, jvm_calls
):
    names = [*map(str, range(300)), "顧客 (1)", "a+b%20", "two\nlines"]
    for name in names:
        (inbox / name).mkdir()
        (inbox / name / "customers.csv").write_text("a,b,c")
    folder = Folder(spark, inbox)
    assert folder.names("") == sorted(names)
    assert jvm_calls(folder.names, "") < 50

    sc = spark.sparkContext
    warehouse = Warehouse(spark.newSession(), tmp_path / "tables")
    tracker = sc.statusTracker()
    previous_job_ids = set(tracker.getJobIdsForGroup())
    loaded_df = load_uploads(warehouse, inbox)
    (listing_stage_id,) = tracker.getJobInfo(
        min(set(tracker.getJobIdsForGroup()) - previous_job_ids)
    ).stageIds
    assert tracker.getStageInfo(listing_stage_id).numTasks <= sc.defaultParallelism
    assert to_row_multiset(loaded_df, "source_path") == to_row_multiset(
        [(f"{name}/customers.csv",) for name in names]
    )


def test_load_packs_small_files_into_tasks_and_restores_open_cost(
    spark, warehouse, inbox, monkeypatch
):
    def count_tasks(draft, files, lines, load_time):
        return lines.rdd.getNumPartitions()

    num_cores = spark.sparkContext.defaultParallelism
    for file_id in range(100 * num_cores):
        upload(inbox, file_id, "a,b,c")
    original_open_cost = spark.conf.get("spark.sql.files.openCostInBytes")
    monkeypatch.setattr(ingest, "append_files", count_tasks)
    assert load_uploads(warehouse, inbox) <= num_cores + 1
    assert spark.conf.get("spark.sql.files.openCostInBytes") == original_open_cost


def test_stream_collects_only_large_file_paths(warehouse, inbox, monkeypatch):
    df_class = type(warehouse.read(RAW))
    collected_rows = []
    original_collect = df_class.collect

    def collect_spy(df):
        collected_rows.extend(rows := original_collect(df))
        return rows

    for file_id in range(40):
        upload(inbox, file_id, "a,b,c")
    large_file = upload(inbox, 40, "a,b,c\n" * 50)
    monkeypatch.setattr(uploads, "_SMALL_FILE_BYTES", 100, raising=False)
    monkeypatch.setattr(df_class, "collect", collect_spy)
    drain(ingest_uploads(warehouse, inbox))
    assert collected_rows == [(large_file.name,)]
    assert to_row_multiset(warehouse.read(RAW), "file_id") == {
        (n,): 1 for n in range(40)
    } | {(40,): 50}


def test_executor_line_splitting_matches_spark_reader(spark, inbox):
    bom = "\ufeff".encode()
    contents = [
        bom,
        bom * 2 + b"a\n" + bom,
        bom + b"\na",
        b"a\r\r\nb\n\rc\r \n",
        b"\n\n",
    ]
    contents += [b"\x83\x65,\xff\0\x85\nb", "a\v\f\x1c\x85\u2028b".encode()]
    for i, content in enumerate(contents):
        (inbox / str(i)).write_bytes(content)
    file_listing = [(str(i), len(content)) for i, content in enumerate(contents)]
    files_df = make_df(spark, "source_path string, length bigint", file_listing)
    folder = Folder(spark, inbox)
    actual, expected = (
        to_row_multiset(lines_df.selectExpr("source_path", "hex(line)"))
        for lines_df in (
            uploads.read_listed_lines(folder, files_df),
            read_lines(folder),
        )
    )
    assert actual == expected


def test_streams_from_hadoop_only_filesystem(spark, warehouse, awkward_dir):
    deliver_uploads(
        Extracts(spark, awkward_dir).read("customer_files"),
        "viewfs://cluster/data/watched",
    )
    drain(ingest_uploads(warehouse, "viewfs://cluster/data/watched"))
    loaded_df = warehouse.read(RAW).drop("source_path")
    assert to_row_multiset(loaded_df) == to_row_multiset(
        run_sql(raw_sql.RAW_CSV_LOAD, awkward_dir)
    )


def test_splits_large_file_across_tasks(spark, inbox):
    lines = [f"\ufeff{i},{'x' * 90},é" for i in range(100_000)]
    upload(inbox, 1, "\ufeff" + "\r\n".join(lines))
    actual = (
        read_lines(Folder(spark, inbox))
        .selectExpr("*", "spark_partition_id() task")
        .toArrow()
    )
    assert len(to_row_multiset(actual, "task")) > 1
    assert to_row_multiset(actual, "line") == to_row_multiset(
        [(line,) for line in lines]
    )
