"""CSV readers and writers on files built here, with awkward values."""

from __future__ import annotations

import os

from scorehouse.sources.csv import read_csv_back, scan_csv, scan_csv_delimited, scan_run_tree, write_csv


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as fh:
        fh.write(text)


def test_scan_csv_bom_blank_lines_tokens_and_order(spark, scratch):
    _write(os.path.join(scratch, "r1", "a.csv"),
           '\ufeff"id","v","note"\n"1","x, y","say ""hi"""\n\n"2","NA",""\n"3",,"N/A"\n')
    _write(os.path.join(scratch, "r2", "b.csv"), '\ufeff"id","v","note"\n"9","nan","multi\nline"\n')
    rows = sorted(tuple(r) for r in scan_csv(spark, scratch).collect())
    assert rows == [("1", "x, y", 'say "hi"', 0), ("2", None, None, 1), ("3", None, None, 2), ("9", None, "multi\nline", 0)]


def test_semicolon_files_keep_line_breaks_and_blanks(spark, scratch):
    # Made-up answers for the test: carriage returns, leading blanks, emoji, quotes and semicolons.
    _write(os.path.join(scratch, "x", "responses.csv"),
           '"model";"response"\n"m1";"  line one\r\nline two  "\n"m2";"a; b ""c"" 😀"\n"m3";\n"m4";""\n')
    rows = sorted(tuple(r) for r in scan_csv_delimited(spark, scratch).collect())
    assert rows == [("m1", "  line one\r\nline two  "), ("m2", 'a; b "c" 😀'), ("m3", None), ("m4", None)]


def test_run_tree_reads_one_kind_with_folder_delimiters(spark, scratch):
    _write(os.path.join(scratch, "run1", "en_us", "M", "1_evaluations.csv"), '"concern","evaluation"\n"a, b","Passed"\n')
    _write(os.path.join(scratch, "run1", "de_de", "M", "2_evaluations.csv"), '"concern";"evaluation"\n"c; d";"Failed"\n')
    _write(os.path.join(scratch, "run1", "de_de", "M", "2_responses.csv"), '"x";"y"\n"1";"2"\n')
    rows = sorted(tuple(r) for r in scan_run_tree(spark, scratch, "evaluations").collect())
    assert rows == [("run1", "de_de", "M", "2_evaluations.csv", "c; d", "Failed"),
                    ("run1", "en_us", "M", "1_evaluations.csv", "a, b", "Passed")]


def test_write_and_read_back_unchanged(spark, scratch):
    # Made-up values for the test: delimiters, quotes, line breaks, blanks, empty and NULL.
    data = [(1, "a,b", 'q"uote', " lead", ""), (2, "line\nbreak", None, "trail ", "x"), (3, "", "", "", None)]
    df = spark.createDataFrame(data, "measure_id long, a string, b string, c string, d string")
    for style in ("plain", "bracketed"):
        path = os.path.join(scratch, style)
        write_csv(df, path, style)
        back = read_csv_back(spark, path, style)
        assert back.columns == df.columns
        got = sorted((int(r[0]),) + tuple(r[1:]) for r in back.collect())
        expected = sorted(data)
        for g, e in zip(got, expected):
            assert all(x == y or (y is None and x in (None, "")) for x, y in zip(g, e))


def test_many_run_folders_are_listed_by_few_tasks(spark, scratch):
    for i in range(150):
        folder = os.path.join(scratch, f"run {i}", ("en_us", "de_de")[i % 2], "m,1")
        os.makedirs(folder)
        with open(os.path.join(folder, "1_evaluations.csv"), "w") as f:
            f.write(("a,b\n", "a;b\n")[i % 2] + (f"{i},x\n", f"{i};x\n")[i % 2])
    jobs = spark.sparkContext.statusTracker()
    spark.sparkContext.setJobGroup("listing", "")
    try:
        tree = scan_run_tree(spark, scratch)
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    stages = [jobs.getStageInfo(s) for job in jobs.getJobIdsForGroup("listing") for s in jobs.getJobInfo(job).stageIds]
    assert max(s.numTasks for s in stages) <= 4 * spark.sparkContext.defaultParallelism
    assert sorted(map(tuple, tree.collect())) == sorted(
        (f"run {i}", ("en_us", "de_de")[i % 2], "m,1", "1_evaluations.csv", str(i), "x") for i in range(150))
