"""CSV files bound by header name."""

from __future__ import annotations

import pytest

from repayflow.plans.training import build_window_features
from repayflow.sources import uploads


def test_column_order_equal_names_and_quoted_text(spark, tmp_path):
    """Made-up files: two of one name in different folders, with different column orders."""
    columns = uploads.CONTACT_UPLOAD_COLUMNS
    for folder, order, lan in (("a", columns, 901), ("b", [*columns[::-1], "extra"], 902)):
        (tmp_path / folder).mkdir()
        values = {"contact_id": f"{lan}1", "lan": f" {lan}", "created_at": "3/5/2024", "type": '" Größe, ""x""\nline 2 "', "call_duration": "1.5"}
        body = [",".join(order)] + [",".join(values.get(c, "") for c in order)] * 2
        (tmp_path / folder / "x.csv").write_text("\n".join(body) + "\n", encoding="utf-8")
    rows = uploads.read_contact_files(spark, f"{tmp_path}/*").collect()
    assert len(rows) == 4 and len({r.source_file for r in rows}) == 2
    assert sorted((r.lan, r.contact_id, r.line_number) for r in rows) == [(901, 9011, 2), (901, 9011, 3), (902, 9021, 2), (902, 9021, 3)]
    assert {r.type for r in rows} == {' Größe, "x"\nline 2 '} and {r.contact_category for r in rows} == {None}


def test_files_reach_the_window_features(spark, tmp_path):
    dues = ",".join(uploads.DUE_UPLOAD_COLUMNS) + "\n" + "\n".join(
        ",".join({"due_id": str(i), "lan": "7", "due_date": f"2024-0{i}-05"}.get(c, "") for c in uploads.DUE_UPLOAD_COLUMNS) for i in (1, 2, 3)
    )
    (tmp_path / "dues.csv").write_text(dues)
    (tmp_path / "contacts.csv").write_text(",".join(uploads.CONTACT_UPLOAD_COLUMNS) + "\n5,7,2024-02-01" + "," * 6 + "\n")
    typed = uploads.dues_from_lines(uploads.read_due_files(spark, f"{tmp_path}/dues.csv"))
    contacts = uploads.contacts_from_lines(uploads.read_contact_files(spark, f"{tmp_path}/contacts.csv"))
    got = {r.window_key: r for r in build_window_features(typed, contacts).collect()}
    assert got["sep_23"].total_num_dues == 3 and got["sep_23"].avg_duration_between_dues == 30.0


def test_a_missing_column_fails_early(spark, tmp_path):
    (tmp_path / "x.csv").write_text("due_id,lan\n1,2\n")
    with pytest.raises(ValueError, match="due_date"):
        uploads.read_due_files(spark, str(tmp_path))


def test_any_file_name_and_many_files(spark, tmp_path):
    names = ["a b.csv", "x[1].csv", "50%.csv", "{a,b}*?.csv", "100%25 größe+1.csv", "back\\slash.csv", *(f"{i}.csv" for i in range(30))]
    for i, name in enumerate(names):
        order = uploads.CONTACT_UPLOAD_COLUMNS[:: 1 if i % 2 else -1]
        (tmp_path / name).write_text(",".join(order) + "\n" + ",".join({"contact_id": str(i)}.get(c, "") for c in order) + "\n")
    (tmp_path / "empty.csv").write_text("")
    rows = uploads.read_contact_files(spark, str(tmp_path)).collect()
    assert sorted(r.contact_id for r in rows) == list(range(len(names)))


def test_headers_are_found_where_files_share_a_task(spark, tmp_path, monkeypatch):
    for i in range(5):
        (tmp_path / f"{i}.csv").write_text(f"a,b{i % 2}\n1,2\n")
    monkeypatch.setattr(type(spark), "newSession", lambda self: self)
    monkeypatch.setattr(type(spark.conf), "set", lambda *_: None)
    got = uploads._headers(spark, [str(tmp_path)])
    assert {h: len(f) for h, f in got.items()} == {("a", "b0"): 3, ("a", "b1"): 2}
