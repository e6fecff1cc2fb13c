"""The stages of the corpus pipeline and clashing column names, on rows made up for the test."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from shelfline.llm import line_dedup, mixing, surrogates

# Columns that users may have, under names that the operators use themselves.
CLASHING = ["_id", "_removed", "_found", "_text", "found", "removed", "doc", "old", "size", "target", "draws", "shard",
            "mix_order", "number", "id", "digest", "node", "piece", "lines"]
DDL = "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"{c} int" for c in CLASHING)


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(7)
    words = ["river", "stone", "window", "garden", "letter", "night", "music", "paper", "water", "light"]
    lines = [" ".join(rng.choice(words) + str(rng.randrange(400)) for _ in range(12)) for _ in range(80)]
    texts = ["\n".join(lines[i:i + 4]) for i in range(0, 80, 4)]
    texts += [texts[0], texts[1] + "\n" + lines[79], None, "", "12 34", "Mr John Miller wrote to ann@mail.test"]
    rows = [(i, text, "en", None if i % 5 == 0 else "s", len(text or ""), *range(len(CLASHING))) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, DDL).repartition(3)


def _extra(df):
    return {tuple(r[c] for c in CLASHING) for r in df.collect()}


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[:-1])
def test_stages_keep_columns_and_take_empty_tables(spark, docs, name, stage):
    got = stage(spark, docs, "")
    assert got.columns == docs.columns and _extra(got) == {tuple(range(len(CLASHING)))}
    assert stage(spark, docs.filter("doc_id < 0"), "").isEmpty()


def test_what_each_stage_drops(spark, docs):
    ids = {name: sorted(r["doc_id"] for r in stage(spark, docs, "").select("doc_id").distinct().collect())
           for name, stage in corpus_pipeline.STAGES[:3]}
    everything = list(range(26))
    assert ids["known_language"] == [i for i in everything if i not in (22, 23, 24)]  # null, empty, without a letter
    assert ids["unrepeated_lines"] == [i for i in everything if i not in (20, 21)]  # nothing is left of their lines
    assert ids["one_of_each_group"] == [i for i in everything if i != 20]


def test_operators_carry_clashing_columns(docs):
    without_lines = line_dedup.remove_repeated_lines(docs)
    assert without_lines.columns == [*docs.columns, "n_removed_lines"] and _extra(without_lines) == _extra(docs)
    replaced = surrogates.replace_entities(docs, b"key")
    assert replaced.columns == [*docs.columns, "replaced"] and _extra(replaced) == _extra(docs)
    planned = mixing.plan_mix(docs.drop("size", "target", "draws"))
    assert {r["shard"] for r in planned.collect()} == {CLASHING.index("shard")}


def test_the_whole_pipeline_takes_an_empty_table(spark, docs, tmp_path):
    docs.filter("doc_id < 0").write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
