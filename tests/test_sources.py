import csv
import io
import random
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from funnelcast.errors import InvalidInput, MissingInputError
from funnelcast.schemas import CUSTOMERS, ORDER_ITEMS, ORDERS, REVIEWS
from funnelcast.sources import files, versioned
from funnelcast.sources.exports import (
    Exports,
    normalize_raw_types,
    replace_empty_with_null,
)
from funnelcast.sources.topics import FolderTopic, from_kafka_records, to_kafka_records
from funnelcast.sources.versioned import VersionedTable
from funnelcast.sources.warehouse import RAW, STAGING, Warehouse
from tests.support import (
    assert_rows_equal,
    at,
    crashing,
    make_df,
    recorded_work,
    collect_records,
    settings,
)

KEY_VALUE_SCHEMA = "key string, value int"


def test_write_json_respects_overwrite_flag(spark, tmp_path):
    path = str(tmp_path / "new folder" / "note.json")
    files.write_json(spark, path, "één")
    with pytest.raises(FileExistsError):
        files.write_json(spark, path, "two", overwrite=False)
    assert files.read_json(spark, path) == "één"
    files.write_json(spark, path, "three")
    assert files.read_json(spark, path) == "three"
    assert [item.name for item in Path(path).parent.iterdir()] == ["note.json"]


def test_upserts_replace_all_rows_per_key_and_survive_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(versioned, "MAX_FOLDERS", 2)
    table = VersionedTable(spark, tmp_path, ["key"])
    table.replace(
        spark.range(50_000, numPartitions=1).selectExpr(
            "string(id) AS key", "int(id) AS value"
        )
    )
    expected = {"0": [0]}
    for step in range(5):
        updates = {f"k{step}": [step], "shared": [None, step], "1": [-step]}
        table.upsert(
            make_df(
                spark,
                KEY_VALUE_SCHEMA,
                [(key, value) for key in updates for value in updates[key]],
            ),
            {"step": step},
        )
        expected |= updates
    reopened = VersionedTable(spark, tmp_path)
    assert reopened.notes == {"step": 4} and len(reopened.current().folders) == 2
    assert reopened.read().count() == 50_007
    df = reopened.read().filter("key IN ('0', '1') OR key > 'a'")
    assert_rows_equal(df, [(key, value) for key in expected for value in expected[key]])


@pytest.mark.parametrize(
    "n_rows", [3, 50_000], ids=["merged into the base", "merged with other changes"]
)
def test_tombstoned_key_stays_deleted_until_reinserted(
    spark, tmp_path, monkeypatch, n_rows
):
    monkeypatch.setattr(versioned, "MAX_FOLDERS", 2)
    table = VersionedTable(spark, tmp_path, ["key"])
    table.replace(
        spark.range(n_rows, numPartitions=1).selectExpr(
            "string(id) AS key", "int(id) AS value"
        )
    )
    table.upsert(
        make_df(spark, KEY_VALUE_SCHEMA, [("0", None), ("1", None)]).withColumn(
            versioned.TOMBSTONE_COLUMN, lit(True)
        )
    )
    table.upsert(make_df(spark, KEY_VALUE_SCHEMA, [("1", -1)]))
    assert_rows_equal(
        VersionedTable(spark, tmp_path).read().filter("key IN ('0', '1', '2')"),
        [("1", -1), ("2", 2)],
    )


def test_failed_commit_leaves_table_unchanged(spark, tmp_path):
    table = VersionedTable(spark, tmp_path, ["key"])
    table.upsert(make_df(spark, KEY_VALUE_SCHEMA, [("a", 1)]), {"step": 1})
    with crashing(files, "write_json"):
        table.upsert(make_df(spark, KEY_VALUE_SCHEMA, [("a", 2)]), {"step": 2})
    reopened = VersionedTable(spark, tmp_path)
    assert_rows_equal(reopened.read(), [("a", 1)])
    assert reopened.notes == {"step": 1}


def test_concurrent_upserts_both_commit_after_conflict(spark, tmp_path, monkeypatch):
    write_json = files.write_json

    def write_after_concurrent_commit(*args, **kwargs):
        monkeypatch.setattr(files, "write_json", write_json)
        VersionedTable(spark, tmp_path, ["key"]).upsert(
            make_df(spark, KEY_VALUE_SCHEMA, [("a", 1), ("b", 1)])
        )
        write_json(*args, **kwargs)

    monkeypatch.setattr(files, "write_json", write_after_concurrent_commit)
    VersionedTable(spark, tmp_path, ["key"]).upsert(
        make_df(spark, KEY_VALUE_SCHEMA, [("b", 2)])
    )
    assert_rows_equal(VersionedTable(spark, tmp_path).read(), [("a", 1), ("b", 2)])


def test_writer_deletes_only_its_own_superseded_folders(spark, tmp_path):
    previous_writer = VersionedTable(spark, tmp_path)
    previous_writer.replace(spark.range(1))
    table = VersionedTable(spark, tmp_path)
    for _ in range(3):
        table.replace(spark.range(2))
    assert [
        (tmp_path / table.version(n).folders[0]).exists() for n in (1, 2, 3, 4)
    ] == [True, False, True, True]
    assert table.superseded_folders() == sorted(
        str(tmp_path / table.version(n).folders[0]) for n in (1, 3)
    )


def test_views_survive_reload_and_new_warehouse_instance_finds_tables(spark, workspace):
    warehouse = workspace.warehouse
    warehouse.replace(RAW, "pairs", make_df(spark, KEY_VALUE_SCHEMA, [("a", 1)]))
    warehouse.define_view(
        STAGING, "keys", f"SELECT key FROM {warehouse.name(RAW, 'pairs')}"
    ).collect()
    warehouse.replace(
        RAW,
        "pairs",
        make_df(spark, f"{KEY_VALUE_SCHEMA}, extra int", [("b", 2, 3), ("b", 2, 3)]),
    )
    assert_rows_equal(spark.table(warehouse.name(STAGING, "keys")), [("b",), ("b",)])
    assert_rows_equal(warehouse.table(RAW, "pairs"), [("b", 2, 3)] * 2)
    with pytest.raises(InvalidInput, match="value"):
        warehouse.replace(RAW, "pairs", make_df(spark, "key string", []))
    with pytest.raises(MissingInputError, match="raw.other"):
        warehouse.table(RAW, "other")
    assert (
        Warehouse(spark, warehouse.root, f"{warehouse.prefix}later_")
        .table(RAW, "pairs")
        .count()
        == 2
    )


def test_csv_reader_maps_columns_by_header_and_preserves_text(spark, tmp_path):
    # The review comments are synthetic test data.
    (tmp_path / "shop_reviews.csv").write_text(
        "order_id,review_id,title,review_comment_message,review_creation_date\n"
        'o1,r1,x," a ""b"", c\\\nd 😀 ",2024-01-02 03:04:05\n'
        '#o2,r2,"", \\n ,2024-13-01 00:00:00\n'
    )
    (tmp_path / "lines.csv").write_text(
        "order_id,order_item_id,price\r\no1,1,NaN\r\no1,2.0,2.5\r\n"
    )
    (tmp_path / "shop_orders.csv").write_text("order_id\n")
    exports = Exports(str(tmp_path), {ORDER_ITEMS: "lines.csv"})
    with pytest.raises(MissingInputError, match="shop_customers.csv"):
        exports.read(spark)
    (tmp_path / "shop_customers.csv").write_text("customer_id\n007\n")

    tables = {
        name: normalize_raw_types(replace_empty_with_null(df))
        for name, (df, _) in exports.read(spark).items()
    }
    assert_rows_equal(
        tables[REVIEWS],
        [
            ("o1", "r1", "x", ' a "b", c\\\nd 😀 ', datetime(2024, 1, 2, 3, 4, 5)),
            ("#o2", "r2", None, " \\n ", None),
        ],
    )
    assert_rows_equal(tables[ORDER_ITEMS], [("o1", 1, None), ("o1", 2, 2.5)])
    assert_rows_equal(tables[CUSTOMERS], [("007",)])
    assert tables[ORDERS].isEmpty()
    assert_rows_equal(
        exports.read(spark, strict=True)[REVIEWS].rows.select("title"), [("x",), ("",)]
    )


def write_order_item_exports(export_dir, csv_text, **options):
    """Write CSV exports in which only the order items have rows, and return their source.

    ``csv_text`` is synthetic test data and may be deliberately malformed.
    """
    for table in (ORDERS, CUSTOMERS, REVIEWS):
        (export_dir / f"{table}.csv").write_text("order_id\n")
    (export_dir / f"{ORDER_ITEMS}.csv").write_bytes(csv_text.encode())
    return Exports(str(export_dir), **options)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_csv_reader_preserves_embedded_newlines_and_nul(spark, tmp_path, line_end):
    lines = [
        "order_id,seller_id",
        '"a\r\nb",plain',
        '\0,"c\r\nd\ne"',
        "",
        "f,",
        'g,""',
        '5" disk,"\0"',
        "",
    ]
    df, _ = write_order_item_exports(tmp_path, line_end.join(lines)).read(
        spark, strict=True
    )[ORDER_ITEMS]
    assert df.columns == ["order_id", "seller_id"]
    assert_rows_equal(
        df,
        [
            ("a\r\nb", "plain"),
            ("\0", "c\r\nd\ne"),
            ("f", None),
            ("g", ""),
            ('5" disk', "\0"),
        ],
    )


@pytest.mark.parametrize(
    ("line_end", "single_line"), [("\n", []), ("\r\n", []), ("\r\n", [ORDER_ITEMS])]
)
def test_csv_round_trip_preserves_random_text(spark, tmp_path, line_end, single_line):
    rng, alphabet = random.Random(1), '""",\\ a#\0é' + ("" if single_line else "\r\n")
    expected = [
        tuple("".join(rng.choices(alphabet, k=rng.randint(1, 6))) for _ in "abc")
        for _ in range(3_000)
    ]
    if line_end == "\r\n":
        expected = [row for row in expected if not row[-1].endswith("\r")]
    csv.writer(buffer := io.StringIO(), lineterminator=line_end).writerows(
        [("order_id", "title", "note"), *expected]
    )
    exports = write_order_item_exports(
        tmp_path, buffer.getvalue(), single_line=single_line
    )
    assert_rows_equal(exports.read(spark, strict=True)[ORDER_ITEMS].rows, expected)


def test_csv_reader_handles_bom_and_quoted_header(spark, tmp_path):
    df, _ = write_order_item_exports(
        tmp_path, '\ufeff"order_id","price"\r\no1,2.5\r\n'
    ).read(spark, strict=True)[ORDER_ITEMS]
    assert collect_records(df) == [{"order_id": "o1", "price": 2.5}]


def test_csv_reader_counts_malformed_records_and_rejects_them_in_strict_mode(
    spark, tmp_path
):
    exports = write_order_item_exports(
        tmp_path, "order_item_id,price\n1,abc\n1.9,2\n3\n4,5,6\n7,NaN\n,\n"
    )
    df, n_malformed = exports.read(spark)[ORDER_ITEMS]
    assert n_malformed == 4
    assert_rows_equal(
        normalize_raw_types(df),
        [(1, None), (None, 2.0), (3, None), (4, 5.0), (7, None), (None, None)],
    )
    with pytest.raises(InvalidInput, match="4 in .*shop_order_items.csv"):
        exports.read(spark, strict=True)


@pytest.mark.parametrize(
    "lines", ['"o1,a\no2,b\no3,c\n', 'o1,"a\no2,b\no3,c\n', 'o1,"a\no2,"b"\no3,c\n']
)
def test_csv_reader_rejects_unclosed_quote(spark, tmp_path, lines):
    with pytest.raises(InvalidInput, match="quote that is not closed"):
        write_order_item_exports(tmp_path, f"order_id,seller_id\n{lines}").read(spark)


@pytest.mark.parametrize("text", ["", "order_id,seller_id\ro1,a\ro2,b\r"])
def test_csv_reader_rejects_missing_header(spark, tmp_path, text):
    with pytest.raises(InvalidInput, match="header line"):
        write_order_item_exports(tmp_path, text).read(spark)


def test_single_line_mode_splits_input_and_rejects_multiline_records(spark, tmp_path):
    text = "order_id,seller_id\r\n" + "".join(
        f'o{n},"a, ""b"""\r\n' for n in range(20_000)
    )
    with settings(spark, files__maxPartitionBytes="64k"), recorded_work(
        spark, tmp_path
    ) as metrics:
        df, _ = write_order_item_exports(
            tmp_path, text, single_line=[ORDER_ITEMS]
        ).read(spark, strict=True)[ORDER_ITEMS]
    assert_rows_equal(df.distinct().groupBy("seller_id").count(), [('a, "b"', 20_000)])
    assert max(metrics.read_by_task) < 5_000
    with pytest.raises(InvalidInput, match="not closed on its line"):
        write_order_item_exports(
            tmp_path, f'{text}o,"two\nlines"\r\n', single_line=[ORDER_ITEMS]
        ).read(spark)


def test_folder_topic_offsets_continue_across_publishes(spark, tmp_path):
    topic = FolderTopic(str(tmp_path / "topic"))
    for payloads in ("ab", "c"):
        topic.publish(
            make_df(
                spark,
                "position long, payload string, session_id string",
                [(*p, "s") for p in enumerate(payloads)],
            )
        )
    assert_rows_equal(
        topic.read(spark).drop("received_at"),
        [(0, "s", "a"), (1, "s", "b"), (2, "s", "c")],
    )


def test_kafka_records_preserve_order_within_session(spark):
    events_df = make_df(
        spark,
        "position long, session_id string, payload string",
        [(n, "é", str(n)) for n in (2, 0, 1)],
    )
    assert collect_records(to_kafka_records(events_df)) == [
        {"key": "é".encode(), "value": value} for value in (b"0", b"1", b"2")
    ]

    schema = "key binary, value binary, partition int, offset long, timestamp timestamp"
    kafka_df = make_df(
        spark,
        schema,
        [(b"a", b"1", 0, 5, at()), (b"b", b"2", 1, 5, at()), (b"a", b"3", 0, 6, at())],
    )
    messages = collect_records(from_kafka_records(kafka_df).orderBy("log_offset"))
    assert [row["payload"] for row in messages] == ["1", "2", "3"]
    assert len({row["log_offset"] for row in messages}) == 3
