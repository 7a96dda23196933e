from quartermill.operators.cleaning import normalize_columns, trim_strings
from quartermill.sources.formats import scan_json_document, scan_tsv
from tests.support import assert_rows

PADDED_TSV = (
    b"series_id   \tyear\tperiod\t   value\tfootnote_codes\r\n"
    b"A1   \t1995\tQ01\t    2.6\t\r\n"
    b'"A\xe9  \t1995\tQ02\t   -1.0\tR\r\n'
)
CLEAN_ROWS = [("A1", 1995, "Q01", 2.6, None), ('"Aé', 1995, "Q02", -1.0, "R")]
SCHEMA = (
    "series_id string, year int, period string, value double, footnote_codes string"
)


def test_infers_schema_and_trims_padded_tsv(spark, tmp_path):
    (tmp_path / "pr.data").write_bytes(PADDED_TSV)
    cleaned = trim_strings(
        normalize_columns(scan_tsv(spark, str(tmp_path / "pr.data")))
    )
    assert ", ".join(map(" ".join, cleaned.dtypes)) == SCHEMA
    assert_rows(cleaned, CLEAN_ROWS)


def test_scan_tsv_with_explicit_schema_trims_on_read(spark, tmp_path):
    (tmp_path / "pr.data").write_bytes(PADDED_TSV)
    assert_rows(scan_tsv(spark, str(tmp_path), SCHEMA, trim=True), CLEAN_ROWS)


def test_multiline_json_is_read_as_single_row(spark, tmp_path):
    (tmp_path / "reply.json").write_text(
        '{"data": [\n  {"Year": 2015},\n  {"Year": 2016}\n]}'
    )
    (document,) = scan_json_document(spark, str(tmp_path / "reply.json")).collect()
    assert [record.Year for record in document.data] == [2015, 2016]
