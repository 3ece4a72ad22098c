import gzip
import re
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from shelfcast.errors import IngestionError
from shelfcast.llm import queries, warc_records
from shelfcast.llm.capture_index import url_key
from shelfcast.llm.queries_sql import ARCHIVED_RECORDS_SQL
from shelfcast.llm.warc import WebArchive
from shelfcast.sources.tables import literal_table
from tests.llm.support import make_text, run_sql, add_conflicting_columns
from tests.support import assert_rows, assert_same_table, collect_column

PAGE_SCHEMA = "page_id long, url string, html string"
LARGE, SMALL = "é" * 500, "x" * 999
ROWS = [
    *((n, "http://hot.example.com/", LARGE) for n in range(40)),
    *(
        (n, f"https://s{n % 3}.example.org/{n}", make_text(n, n))
        for n in range(40, 100)
    ),
    (100, "http://example.org", SMALL),
    (101, "http://example.organic/", SMALL),
    (102, None, None),
    (103, "", ""),
    # Synthetic page whose body mimics a WARC record and whose URL attempts header injection.
    (104, "http://a.test/x y\r\nWARC-Type: revisit", "\r\n\r\nWARC/1.1\r\n\0\r\n\r\n"),
    (-5, "http://a.test/long", make_text(700_000, 1)),
]
INVALID_ID_ROWS = [(None, "http://a.test/", LARGE), ROWS[0], ROWS[39]]


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    pages = add_conflicting_columns(
        literal_table(spark, ROWS + INVALID_ID_ROWS, PAGE_SCHEMA), "digest", "payload"
    )
    archive_dir = tmp_path_factory.mktemp("web") / "an archive"
    return WebArchive(spark, archive_dir).write(pages, file_bytes=3000, block_lines=4)


def get_archive_dir(archive):
    return Path(archive.folder.removeprefix("file:"))


def test_round_trip_preserves_all_rows(archive):
    expected = []
    for page_id, _, html in ROWS + INVALID_ID_ROWS:
        type_and_ref = ("revisit", 39) if page_id in range(39) else ("response", None)
        expected.append((page_id, *type_and_ref, (html or "").encode()))
    assert_rows(archive.read(archive.find_all()).drop("url"), expected)


def test_writes_valid_warc_files(archive):
    records = []
    for path in get_archive_dir(archive).glob("*.warc.gz"):
        with gzip.open(path) as stream:
            while version := stream.readline():
                lines = iter(stream.readline, b"\r\n")
                headers = dict(line.decode()[:-2].split(": ", 1) for line in lines)
                block = stream.read(int(headers["Content-Length"]))
                assert version == b"WARC/1.1\r\n" and stream.read(4) == b"\r\n\r\n"
                records.append((headers, block))
    blocks_by_id = {headers["WARC-Record-ID"]: block for headers, block in records}
    assert len(blocks_by_id) == len(records) == len(ROWS + INVALID_ID_ROWS)
    revisits = [record for record in records if record[0]["WARC-Type"] == "revisit"]
    assert len(revisits) == 40
    for headers, block in revisits:
        assert len(block) < 100 and blocks_by_id[headers["WARC-Refers-To"]].endswith(
            LARGE.encode()
        )


def test_cdx_index_is_sorted_and_secondary_index_is_sparse(archive):
    shards = []
    for path in get_archive_dir(archive).glob("index/*.idx"):
        lines = gzip.decompress(path.with_suffix(".cdx.gz").read_bytes()).splitlines()
        assert [
            entry.split(b"\t")[0] for entry in path.read_bytes().splitlines()
        ] == lines[::4]
        shards.append(lines)
    lines = [line for shard in sorted(shards) for line in shard]
    assert lines == sorted(lines) and max(map(len, shards)) < 30


def test_lookup_by_url_id_and_domain(archive, table):
    def read_page_ids(locations):
        return collect_column(archive.read(locations), "page_id")

    urls = zip(
        ["HTTPS://www.hot.example.com:443#top", "http://hot.example.com/", "zzz", None]
    )
    assert read_page_ids(archive.find(table(urls, "url string"))) == sorted(
        [*range(40), 0, 39, 102]
    )
    assert read_page_ids(
        archive.find(table([ROWS[3], ROWS[-2]], PAGE_SCHEMA), id_col="page_id")
    ) == [3, 104]
    domains = table([("example.org",), ("s1.example.org",)], "domain string")
    assert read_page_ids(archive.find_domains(domains)) == list(range(40, 101))


def test_url_key_canonicalizes_to_surt(table):
    expected = {
        "https://M.Example.com/A?b=2&a=1#top": "com,example,m)/a?a=1&b=2",
        "http://sam@www.example.com:80": "com,example)/",
        "example.com:8080/x": "com,example:8080)/x",
    }
    result = table(zip(expected), "url string").select("url", url_key(F.col("url")))
    assert_rows(result, list(expected.items()))


def test_raises_on_overwrite_missing_archive_and_truncated_record(
    spark, archive, table, tmp_path
):
    with pytest.raises(FileExistsError):
        archive.write(table([], PAGE_SCHEMA))
    with pytest.raises(IngestionError):
        WebArchive(spark, tmp_path).find_all()
    # Deliberately truncate a valid record.
    record = gzip.decompress(warc_records.encode({}, b"payload", 7))
    with pytest.raises(ValueError, match=re.escape("Not a whole")):
        warc_records.decode(gzip.compress(record[:-6]))


def test_query_handles_empty_input(spark, corpus):
    assert_rows(queries.archived_pages(spark, corpus(pages=[])), [])


def test_query_matches_sql(spark, sample_dir, corpus):
    for data_dir in (sample_dir, corpus(pages=ROWS[:-1])):
        result = queries.archived_pages(spark, data_dir)
        assert_same_table(result, run_sql(ARCHIVED_RECORDS_SQL, data_dir))
