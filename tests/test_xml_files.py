"""XML files read with Spark's XML source (all content made up)."""

from __future__ import annotations

import os

import pytest

from carepulse.sources import xml_files
from tests import builders as B


def write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)


def test_treatment_files_by_code(spark, scratch_dir):
    root = os.path.join(scratch_dir, "treatment")
    write(os.path.join(root, "srch=03", "p1.xml"),
          B.envelope(B.item(addr=" 서울특별시 1 ", yadmNm="A &amp; B", ykiho="K1") + B.item(addr="", yadmNm="C", ykiho="K2")))
    write(os.path.join(root, "srch=12", "p1.xml"), B.envelope(B.item(addr="x", yadmNm="D", ykiho="K1")))
    got = sorted(tuple(r) for r in xml_files.read_treatment_xml(spark, root).collect())
    assert got == [("K1", "A & B", " 서울특별시 1 ", "03"), ("K1", "D", "x", "12"), ("K2", "C", "", "03")]


def test_missing_child_fails_in_strict_mode(spark, scratch_dir):
    root = os.path.join(scratch_dir, "treatment")
    write(os.path.join(root, "srch=99", "p1.xml"), B.envelope(B.item(yadmNm="No Addr", ykiho="K9")))
    with pytest.raises(Exception):
        xml_files.read_treatment_xml(spark, root).collect()
    assert xml_files.read_treatment_xml(spark, root, strict=False).count() == 0


def test_evaluation_files_decode_grades(spark, scratch_dir):
    root = os.path.join(scratch_dir, "evaluation")
    write(os.path.join(root, "p1.xml"), B.envelope(
        B.item(yadmNm="E1", ykiho="E+1", asmGrd01="1", asmGrd02="양호", asmGrd23="등급제외")
        + B.item(yadmNm="E2", ykiho="E+2", asmGrd03="")))
    rows = xml_files.read_evaluation_xml(spark, root, strict=False).collect()
    assert [(r.ykiho, r.asmGrd01, r.asmGrd02, r.asmGrd03, r.asmGrd23) for r in rows] == [("E+1", 1, 1, 0, 0)]
    with pytest.raises(Exception):
        xml_files.read_evaluation_xml(spark, root).collect()


def test_items_left_out_are_returned_as_rejects(spark, scratch_dir):
    root = os.path.join(scratch_dir, "treatment")
    broken = "<item><ykiho>K3</ykiho><yadmNm>C</addr></item>"
    write(os.path.join(root, "srch=03", "p1.xml"), B.envelope(
        B.item(addr="a", yadmNm="A", ykiho="K1") + B.item(yadmNm="No Addr", ykiho="K2") + broken))
    assert [r.ykiho for r in xml_files.read_treatment_xml(spark, root, strict=False).collect()] == ["K1"]
    rejects = {r.reason: r for r in xml_files.read_treatment_rejects(spark, root).collect()}
    assert rejects.keys() == {"missing_addr", "malformed"}
    assert rejects["missing_addr"].ykiho == "K2" and "K3" in rejects["malformed"].malformed
    root = os.path.join(scratch_dir, "evaluation")
    write(os.path.join(root, "p1.xml"), B.envelope(
        B.item(yadmNm="E1", ykiho="K1", asmGrd01="1") + B.item(yadmNm="E2", ykiho="K2", asmGrd03="9")))
    bad = xml_files.read_evaluation_rejects(spark, root).collect()
    assert [(r.ykiho, r.reason, r.asmGrd03) for r in bad] == [("K2", "invalid_grade", "9")]
