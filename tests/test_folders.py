"""Folder trees as rows: hidden, underscored and empty files count."""

from conflux.plans.review import scan_folder
from conflux.sources.folders import list_files


def test_no_file_is_missed(spark, tmp_path):
    tree = {"one/_setup.py": b"a = 1\n", "one/.hidden.md": b"", "one/deep/er/x.TXT": b"\xff!", "_two/a b%41.sql": b"select 1", "_two/.git/config.txt": b"x", "_two/big.txt": b"x" * 102_401, "top.py": b"in no folder"}
    for name, content in tree.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes(content)
    (tmp_path / "empty").mkdir()
    assert list_files(spark, str(tmp_path)).count() == 6
    rows = {(r.corpus_id, r.path): (r.n_bytes, r.text) for r in scan_folder(spark, str(tmp_path)).collect()}
    assert rows == {
        ("one", "_setup.py"): (6, "a = 1\n"),
        ("one", ".hidden.md"): (0, ""),
        ("one", "deep/er/x.TXT"): (2, "�!"),
        ("_two", "a b%41.sql"): (8, "select 1"),
    }
