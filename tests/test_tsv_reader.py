"""Tab-separated files are read line by line, with the columns of each file's own header."""

import pytest

from vintage.sources.tsv import read_tsv


def test_blank_lines_and_column_orders(spark, tmp_path):
    (tmp_path / "one.txt").write_text("A Code\tB\n1\t x \n\n \t\nA Code\tB\n2\n")
    (tmp_path / "two.txt").write_text("b\ta_code\textra\r\ny\t3\tz\r\n")
    (tmp_path / "empty.txt").write_text("")
    rows = read_tsv(spark, [str(tmp_path)], root=str(tmp_path), columns=["a_code", "b"]).collect()
    assert sorted(map(tuple, rows), key=str) == sorted([
        ("one.txt", "1", " x "), ("one.txt", None, None), ("one.txt", " ", None), ("one.txt", "A Code", "B"), ("one.txt", "2", None),
        ("two.txt", "3", "y")], key=str)
    everything = read_tsv(spark, [str(tmp_path)])
    assert set(everything.columns) == {"_source_file", "a_code", "b", "extra"} and everything.filter("extra = 'z'").count() == 1
    with pytest.raises(ValueError, match="extra"):
        read_tsv(spark, [str(tmp_path)], columns=["extra"])


def test_folders_are_read_at_any_depth(spark, tmp_path):
    for version in ("v=1", "v=2"):
        (tmp_path / "raw" / version).mkdir(parents=True)
        (tmp_path / "raw" / version / "one").write_text(f"A\n{version}\n")
    rows = read_tsv(spark, [str(tmp_path)], root=str(tmp_path)).collect()
    assert sorted(map(tuple, rows)) == [("raw/v=1/one", "v=1"), ("raw/v=2/one", "v=2")]
