"""Tests for reading and writing CSV. All file contents, including the corrupt files, are synthetic."""

import codecs
import csv
import random
from datetime import datetime
from decimal import Decimal

import pytest

from outskirts import storage
from outskirts.errors import InputError
from outskirts.settings import Settings
from outskirts.sources import pieces
from outskirts.sources.csv_files import MAX_COLUMNS, CsvFiles
from outskirts.sources.csv_parsing import column_names
from outskirts.sources.encodings import detect_encodings, guess_encodings
from outskirts.sources.files import read_archived_files, list_folder, restore_archive
from outskirts.sources.reports import read_csv, write_csv, write_lines
from tests import brute_force
from tests.compare import assert_same_rows, get_query_plan, collect_rows, make_table


def make_input_folder(tmp_path, contents: dict[str, bytes]) -> str:
    for name, content in contents.items():
        (tmp_path / "in" / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / "in" / name).write_bytes(content)
    return str(tmp_path / "in")


def make_archive(spark, contents: dict[str, bytes]):
    return make_table(
        spark,
        "file_path string, file_bytes binary",
        ((f"in/{name}", data) for name, data in contents.items()),
    )


def random_file(rng: random.Random) -> bytes:
    """Generate CSV bytes with many quotes and line breaks in a random encoding. About a third are unreadable."""

    def random_field() -> str:
        text = "".join(
            rng.choices(
                [
                    '"',
                    ",",
                    "\n",
                    "\r\n",
                    "\r",
                    "a",
                    "ソ",
                    "上",
                    "NA",
                    " ",
                    "\\",
                    "\0",
                    "7",
                ],
                k=rng.randrange(7),
            )
        )
        can_omit_quotes = not set(text) & set(",\r\n") and not text.startswith('"')
        return (
            text
            if can_omit_quotes and rng.random() < 0.8
            else '"' + text.replace('"', '""') + '"'
        )

    lines = [
        ",".join(random_field() for _ in range(3 if k == 0 else rng.randint(1, 3)))
        for k in range(rng.randrange(25))
    ]
    text = "\n" * rng.choice([0, 0, 70]) + "".join(
        line + rng.choice(["\n", "\r\n", "\r", "\n\n"]) for line in lines
    )
    offset = rng.randint(0, len(text))
    text = rng.choice(
        [
            text,
            text,
            text,
            text.rstrip(),
            text[:offset],
            text[:offset] + rng.choice(['"', ",,,"]) + text[offset:],
        ]
    )
    bom, codec = rng.choice(
        [
            *((bom, codec) for bom, (_, codec) in pieces.BOM_ENCODINGS.items()),
            (b"", "utf-8"),
            (b"", "cp932"),
            (b"", "euc-jp"),
        ]
    )
    return bom + text.encode(codec) + (b"\x81" if rng.random() < 0.05 else b"")


@pytest.mark.parametrize("block_bytes", [6, 64, pieces.BLOCK_BYTES])
@pytest.mark.parametrize("source", ["archive", "folder"])
def test_matches_sequential_parser_on_random_files(
    spark, tmp_path, monkeypatch, source, block_bytes
):
    rng = random.Random(f"{source} {block_bytes}")
    contents = {f"{k:03d}.csv": random_file(rng) for k in range(300)}
    monkeypatch.setattr(pieces, "BLOCK_BYTES", block_bytes)
    files = (
        read_archived_files(make_archive(spark, contents))
        if source == "archive"
        else list_folder(spark, make_input_folder(tmp_path, contents))
    )
    expected = {
        f"in/{name}": brute_force.read_csv_file(content)
        for name, content in contents.items()
    }
    assert {file.status for file in expected.values()} == {
        "ok",
        "empty",
        "malformed",
        "undecodable",
    }

    csv_files = CsvFiles(files)
    records = [
        (path, k, record)
        for path, file in expected.items()
        for k, record in enumerate(file.records or [])
    ]
    assert_same_rows(
        csv_files.verdicts.select("file_path", "status", "header"),
        [(p, f.status, f.header) for p, f in expected.items()],
    )
    assert_same_rows(
        csv_files.positions(),
        [(index, path, k) for index, (path, k, _) in enumerate(records)],
    )
    assert_same_rows(
        csv_files.cells(),
        [(path, k, *cell) for path, k, record in records for cell in record.items()],
    )
    assert_same_rows(
        detect_encodings(files),
        [
            (f"in/{n}", brute_force.detect_encoding(c), len(c))
            for n, c in contents.items()
        ],
    )


def test_header_encoding_is_detected_from_later_blocks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(pieces, "BLOCK_BYTES", 32)
    folder = make_input_folder(
        tmp_path, {"a.csv": ("ｱｲ\n" + "1\n" * 100 + "店舗\n").encode("cp932")}
    )
    assert pieces.split_files(list_folder(spark, folder)).rows.count() > 5
    assert collect_rows(
        CsvFiles.in_folder(spark, folder).verdicts.select(
            "encoding", "header", "n_records"
        )
    ) == [("cp932", ["ｱｲ"], 101)]


def test_files_are_unioned_by_column_name_in_path_order(spark, tmp_path, any_size):
    contents = {
        "b c+%20.csv": "amount,id,店舗\r\n 7 ,3,渋谷\r\n".encode("cp932"),
        "_a.csv": "id,店舗,amount\n1,NA,1.5\n002\n".encode("utf-8-sig"),
        "c:1.csv": b'id,Amount,row_index\n4,TRUE,"x, ""y""\nz"\n',
        "empty.csv": b"",
        "d.txt": b"id\n9\n",
        "e.CSV": b"id\n9\n",
        "sub.csv/e.csv": b"id\n9\n",
    }
    table = CsvFiles.in_folder(spark, make_input_folder(tmp_path, contents)).load()
    table.save(str(tmp_path / "table"))
    stored_df = storage.load_table(spark, str(tmp_path / "table"))
    assert stored_df.columns == [
        "row_index.1",
        "id",
        "店舗",
        "amount",
        "Amount",
        "row_index",
    ]
    expected = [
        (0, 1, None, 1.5, None, None),
        (1, 2, None, None, None, None),
        (2, 3, "渋谷", 7.0, None, None),
        (3, 4, None, None, True, 'x, "y"\nz'),
    ]
    assert_same_rows(stored_df, expected)
    assert collect_rows(table.files.set_aside) == [
        ("in/empty.csv", "empty", "there is no header")
    ]


def test_type_inference_uses_every_value(spark):
    columns = {
        "integer": [" 7 ", "+007", "-9223372036854775808"],
        "float": ["1", "2", "9223372036854775808"],
        "float.1": ["1.", ".5", "-1E-3"],
        "float.2": ["", "NA", "null"],
        "boolean": ["true", "FALSE", "tRuE"],
        **{
            f"string.{k}": ["1", "2", non_numeric]
            for k, non_numeric in enumerate(
                ["7d", "1f", "0x1", "inf", "１", "3\n", "\t3", ".", "true", " "]
            )
        },
        **{
            f"string.b{k}": ["true", "false", non_boolean]
            for k, non_boolean in enumerate(["yes", "T", " true"])
        },
    }
    text = "\n".join(
        ",".join(f'"{cell}"' for cell in line)
        for line in [columns, *zip(*columns.values())]
    )
    table = CsvFiles(
        read_archived_files(make_archive(spark, {"a.csv": text.encode()}))
    ).load()
    assert [column.type for column in table.columns] == [
        name.split(".")[0] for name in columns
    ]
    assert sorted(collect_rows(table.rows))[2][2:7] == (
        -(2**63),
        2.0**63,
        -0.001,
        None,
        True,
    )


def test_header_names_are_made_unique():
    assert column_names(["a", "", "a", "a.1", "A", "a", "Unnamed: 1"]) == [
        "a",
        "Unnamed: 1",
        "a.1",
        "a.1.1",
        "A",
        "a.2",
        "Unnamed: 1.1",
    ]


def test_raises_when_folder_is_missing_or_has_no_csv_files(spark, tmp_path):
    with pytest.raises(InputError, match="does not exist"):
        CsvFiles.in_folder(spark, str(tmp_path / "in"))
    with pytest.raises(InputError, match="no CSV file"):
        CsvFiles.in_folder(spark, make_input_folder(tmp_path, {"a.txt": b"a\n1\n"}))


def test_returns_empty_results_when_all_files_are_unreadable(spark, tmp_path):
    files = CsvFiles.in_folder(spark, make_input_folder(tmp_path, {"a.csv": b'a\n"1'}))
    assert [
        collect_rows(df)
        for df in (files.cells(), files.positions(), files.layouts(), files.load().rows)
    ] == [[]] * 4


def test_file_modified_between_passes_raises_unless_records_are_cached(spark, tmp_path):
    listing_df = list_folder(
        spark, make_input_folder(tmp_path, {"a.csv": b"a\n1\n2\n"})
    )
    cached_files = CsvFiles(listing_df)
    uncached_files = CsvFiles(listing_df, keep_records=False)
    make_input_folder(tmp_path, {"a.csv": b"a\n123\n"})
    assert_same_rows(cached_files.cells().select("cell"), [("1",), ("2",)])
    with pytest.raises(Exception, match="changed while it was being read"):
        uncached_files.cells().collect()


def test_unsplit_files_are_read_without_shuffle(spark, as_if_huge):
    files = CsvFiles(
        read_archived_files(
            make_archive(spark, {"a.csv": b"a\n1\n", "b.csv": b"b,a\n2,3\n"})
        )
    )
    assert "Exchange" not in get_query_plan(files.cells()) + get_query_plan(
        files.records(["a"])
    )
    assert_same_rows(
        files.load().rows, [(0, "in/a.csv", 1, None), (1, "in/b.csv", 3, 2)]
    )


def test_column_limit_applies_only_to_wide_format(spark):
    names = [f"c{k}" for k in range(MAX_COLUMNS + 1)]
    contents = {
        f"{k}.csv": 2 * (",".join(header) + "\n").encode()
        for k, header in enumerate((names[:99], names[99:]))
    }
    files = CsvFiles(read_archived_files(make_archive(spark, contents)))
    assert_same_rows(files.cells().select("column_name", "cell"), zip(names, names))
    assert_same_rows(
        files.column_types(), [(name, k, "string", 1) for k, name in enumerate(names)]
    )
    assert_same_rows(
        files.layouts().select("lacking_columns"), [(names[99:],), (names[:99],)]
    )
    with pytest.raises(InputError, match="columns"):
        files.load()


def test_large_listing_is_paginated_into_manifest(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("outskirts.sources.files.PAGE_FILES", 4)
    sizes = {f"{k}.csv": k for k in range(10)}
    folder = make_input_folder(
        tmp_path,
        {name: bytes(size) for name, size in sizes.items()} | {"sub/x.csv": b""},
    )
    listing_df = list_folder(spark, folder)
    assert len(listing_df.inputFiles()) == 2
    assert_same_rows(
        listing_df.drop("uri"), [(f"in/{name}", size) for name, size in sizes.items()]
    )
    assert dict(storage.list_files(spark, folder)) == sizes


def test_restore_archive_rejects_path_traversal(spark, tmp_path):
    with pytest.raises(Exception, match="outside the folder"):
        restore_archive(
            make_archive(spark, {"../../a.csv": b""}), str(tmp_path / "restored")
        )


SENTENCES = [
    ("cp1252", "colis déjà préparé, reçu égaré à la caisse"),
    ("cp1252", "Größe geändert, Lieferung für München verspätet"),
    ("cp1252", "el envío llegará mañana, dirección inválida"),
    ("cp1250", "przesyłka została już wysłana, proszę sprawdzić ilość"),
    ("cp1250", "zásilka byla poškozena při přepravě, děkujeme"),
    ("cp1254", "sipariş yanlış adrese gönderildi, değişim yapılacak"),
    ("cp1251", "Коробка пришла помятой, чек напечатан повторно"),
    ("koi8-r", "Коробка пришла помятой, чек напечатан повторно"),
    ("cp866", "Коробка пришла помятой, чек напечатан повторно"),
    ("cp1253", "το δέμα παραδόθηκε στον πελάτη με καθυστέρηση"),
    ("cp1255", "החבילה הגיעה באיחור והלקוח ביקש החזר מלא"),
    ("cp1256", "وصلت الشحنة متأخرة وطلب العميل استرداد المبلغ"),
    ("cp874", "สินค้าถูกส่งไปยังลูกค้าเรียบร้อยแล้วเมื่อวานนี้"),
    ("cp932", "午後に再配達を希望、領収書の宛名は空欄で"),
    ("euc-jp", "午後に再配達を希望、領収書の宛名は空欄で"),
    ("euc-jp", "店舗 受付 出荷済 北口支店"),
    ("cp949", "상자가 늦게 도착했습니다 영수증을 새로 발행했습니다"),
    ("gbk", "收据需要再打印一次，这个箱子已经送到仓库"),
    ("cp950", "收據需要再列印一次，這個箱子已經送到倉庫"),
    ("iso8859-2", "przesyłka została już wysłana, proszę sprawdzić ilość"),
    ("iso8859-2", "zásilka byla poškozena při přepravě, děkujeme"),
    ("cp852", "zásilka byla poškozena při přepravě, děkujeme"),
    ("iso8859-15", "le cœur de l'œuvre a déjà été livré"),
    ("cp850", "Größe geändert, Lieferung für München verspätet"),
    ("mac-roman", "colis déjà préparé, reçu égaré à la caisse"),
    ("iso8859-5", "Коробка пришла помятой, чек напечатан повторно"),
    ("mac-cyrillic", "Коробка пришла помятой, чек напечатан повторно"),
    ("iso2022-jp", "あとが午後に再配達を希望"),
    ("iso2022-kr", "상자가 늦게 도착했습니다"),
    ("utf-16-le", "plain"),
    ("utf-16-le", "上 ∢ 😊"),
    ("utf-16-be", "店舗"),
    ("utf-32", "店舗"),
    ("utf-32-be", "plain"),
    ("utf-8", "déjà 店舗"),
    ("utf-8-sig", "plain"),
    ("utf-16", "店舗"),
    ("ascii", "plain"),
]


@pytest.mark.parametrize("block_bytes", [64, pieces.BLOCK_BYTES])
def test_guesses_encoding_from_one_sentence(spark, tmp_path, monkeypatch, block_bytes):
    monkeypatch.setattr(pieces, "BLOCK_BYTES", block_bytes)
    contents = {
        f"{k:02d}.csv": ("id,note\n" + "1,ok\n" * 40 + f'2,"{text}"\n').encode(codec)
        for k, (codec, text) in enumerate(SENTENCES)
    }
    contents |= {
        "noise.csv": random.Random(0).randbytes(2000),
        "torn.csv": codecs.BOM_UTF8 + b"\xff",
    }
    contents["wide.csv"] = ("a,b\n" * 5000).encode("utf-32") + b"\xff" * 4
    guesses = sorted(
        collect_rows(
            guess_encodings(list_folder(spark, make_input_folder(tmp_path, contents)))
        )
    )
    assert [guess[1] for guess in guesses] == [codec for codec, _ in SENTENCES] + [
        None
    ] * 3
    assert all(
        confidence > 0.5 if encoding else confidence == 0
        for _, encoding, confidence, *_ in guesses
    )


def test_unsupported_encodings_have_low_confidence(spark):
    unsupported = {
        "cp855": "Коробка пришла помятой, чек напечатан повторно",
        "cp737": "το δέμα παραδόθηκε στον πελάτη με καθυστέρηση",
        "mac-greek": "το δέμα παραδόθηκε στον πελάτη με καθυστέρηση",
        "mac-latin2": "zásilka byla poškozena při přepravě, děkujeme",
        "iso8859-4": "siuntinys buvo pažeistas, prašome grąžinti pinigų likutį",
        "johab": "상자가 늦게 도착했습니다 영수증을 새로 발행했습니다",
        "cp500": "the parcel arrived late",
    }
    archive_df = make_archive(
        spark,
        {
            codec: f'note\n"{text}"\n'.encode(codec)
            for codec, text in unsupported.items()
        },
    )
    assert (
        collect_rows(
            guess_encodings(read_archived_files(archive_df)).filter("confidence > 0.5")
        )
        == []
    )


@pytest.mark.parametrize(
    "source, block_bytes",
    [("folder", pieces.BLOCK_BYTES), ("folder", 8), ("archive", 8)],
)
def test_loads_files_with_guessed_encodings(
    spark, tmp_path, monkeypatch, source, block_bytes
):
    monkeypatch.setattr(pieces, "BLOCK_BYTES", block_bytes)
    contents = {
        f"{k:02d}.csv": f'note\n"{text}"\n'.encode(codec)
        for k, (codec, text) in enumerate(SENTENCES)
    }
    contents["noise.csv"] = random.Random(0).randbytes(2000)
    if source == "archive":
        files = CsvFiles(
            read_archived_files(make_archive(spark, contents)),
            Settings(guess_encodings=True),
        )
    else:
        files = CsvFiles.in_folder(
            spark, make_input_folder(tmp_path, contents), Settings(guess_encodings=True)
        )
    assert [cell for *_, cell in sorted(collect_rows(files.cells()))] == [
        text for _, text in SENTENCES
    ]
    assert [row[:2] for row in collect_rows(files.set_aside)] == [
        ("in/noise.csv", "undecodable")
    ]


def test_reports_round_trip_and_parse_as_standard_csv(spark, tmp_path):
    texts = [
        " padded ",
        'say "hi", \\"twice\\"',
        "a\nb",
        "a\r\nb",
        "a\rb",
        "\r",
        "NA",
        "nan",
        "#x",
        "\\",
        '"',
        '""',
        "\0",
        "😀",
        "\ufeffx",
        " ",
    ]
    rows = [
        (
            text,
            0.1 + 10.0**k,
            Decimal("-0.10"),
            datetime(2024, 3, 10, 2, 30, 0, k),
            k % 2 == 0,
        )
        for k, text in enumerate(texts)
    ]
    df = make_table(
        spark,
        "a string, b double, c decimal(5, 2), d timestamp_ntz, e boolean",
        [*rows, ("", float("nan"), None, None, None)],
    )
    df = df.toDF("#note", "x, y", "amount", "Amount", 'the "flag"')
    write_csv(df, str(tmp_path / "report"))
    assert_same_rows(
        read_csv(spark, str(tmp_path / "report"), df.schema),
        [*rows, (None,) * 5],
        tolerance=0,
    )

    notes = []
    for part_file in (tmp_path / "report").glob("*.csv"):
        assert part_file.read_bytes().startswith(codecs.BOM_UTF8)
        with part_file.open(encoding="utf-8-sig", newline="") as f:
            header, *records = csv.reader(f, strict=True)
        assert header == df.columns
        notes += [record[0] for record in records]
    assert sorted(notes) == sorted([*texts, ""])
    assert spark.conf.get("spark.sql.caseSensitive") == "false"


def test_write_csv_does_not_overwrite_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    for path in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(FileExistsError):
            write_csv(spark.range(3), str(path))
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_empty_report_overwrites_existing_report(spark, tmp_path):
    df = make_table(spark, "a int, b array<int>", [(1, [2])] * 9)
    write_csv(df, str(tmp_path))
    write_csv(df.filter("a > 1"), str(tmp_path))
    assert [part_file.read_bytes() for part_file in tmp_path.glob("*.csv")] == [
        codecs.BOM_UTF8 + b"a,b\n"
    ]


@pytest.mark.parametrize(
    "lines, text",
    [
        ([], ""),
        (["z", "担当, 副", "a\nb", *"98765"], "z\n担当, 副\na\\nb\n9\n8\n7\n6\n5\n"),
    ],
)
def test_write_lines_preserves_order(spark, tmp_path, lines, text):
    write_lines(spark, lines, str(tmp_path))
    assert [part_file.read_bytes() for part_file in tmp_path.glob("*.txt")] == [
        text.encode()
    ]
