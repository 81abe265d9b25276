"""The corpus pipeline on made-up documents."""

import corpus_pipeline


def test_stages_keep_clean_documents(spark, tmp_path):
    prose = lambda n: "\n".join(f"Line {k} of text {n * 31 + k} tells about thing {n * k + 7}, place {n + k * k} and day {k}." for k in range(12))
    rows = [(n, prose(n), "en", f"s{n % 3}", 1) for n in range(40)]
    rows += [(100, prose(1), "en", "s0", 1), (1, prose(1), "en", "s1", 1), (101, prose(2).replace(" ", "  "), "en", "s0", 1), (102, None, None, None, None), (103, "short", "en", "s0", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    data = str(tmp_path)
    docs.write.parquet(f"{data}/documents.parquet")
    spark.createDataFrame([(1, 1)], "doc_id long, quality int").write.parquet(f"{data}/labels.parquet")
    columns, left = docs.columns, []
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        stage(spark, docs, data).write.parquet(f"{data}/{number}")
        docs = spark.read.parquet(f"{data}/{number}")
        assert docs.columns == columns
        left.append(sorted(r.doc_id for r in docs.collect()))
    assert left[0] == sorted([*range(40), 1, 100, 101])
    assert left[1] == sorted({*range(40)} - {2} | {101})
    assert set(left[2]) <= set(left[1]) and left[3]
    assert corpus_pipeline.run(spark, data).count() > 0


def test_stages_keep_columns_of_any_name(spark, tmp_path):
    # Made-up columns called like those that stages use inside.
    names = ["_id", "_mark", "epochs", "cut_key", "source_size", "key", "id", "mark", "c0", "c9", "size", "mix_copies", "first", "copy", "kept", "root", "row"]
    text = lambda n: "\n".join(f"Line {k} of text {n * 31 + k} tells about thing {n * k + 7}, place {n + k * k} and day {k}." for k in range(12))
    docs = spark.createDataFrame([(n, text(n), "en", f"s{n % 3}", *names) for n in range(12)],
                                 "doc_id long, text string, lang string, source string, " + ", ".join(f"`{c}` string" for c in names))
    spark.createDataFrame([(1, 1)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, str(tmp_path))
        assert kept.columns == docs.columns
        rows = kept.collect()
        assert rows and all([r[c] for c in names] == names and r.text == text(r.doc_id) for r in rows)
    assert corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path)).count() > 0
