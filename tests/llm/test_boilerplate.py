"""Test boilerplate removal against exact distinct-site counts per line."""

import random
from collections import defaultdict

from pyspark.sql import functions as F

from tests.llm.support import EDGE_CASE_TEXTS, documents, with_clashing_columns
from tests.support import assert_same_rows
from tillstar.llm.boilerplate import BoilerplateRemover


def brute_force_remove_boilerplate(rows: list[tuple], min_sites: int) -> list[tuple]:
    sites_by_line, results = defaultdict(set), []
    for _, text, site in rows:
        for line in (text or "").split("\n"):
            sites_by_line[line.strip(" \t\r")].add(site)
    sites_by_line[""].clear()
    for doc_id, text, _ in rows:
        lines = [] if text is None else text.split("\n")
        content_lines = [
            line
            for line in lines
            if len(sites_by_line[line.strip(" \t\r")]) < min_sites
        ]
        results.append(
            (
                doc_id,
                None if text is None else "\n".join(content_lines),
                len(lines),
                len(lines) - len(content_lines),
            )
        )
    return results


def test_removal_matches_brute_force(spark, either_join):
    rng, sites = random.Random(1), [None, *"abcdefg"]

    def generate_line() -> str:
        prefix = rng.choice(["", " ", "\t"])
        suffix = rng.choice(["", "\r", "\n"])
        return f"{prefix}line {int(200 * rng.random() ** 2)}{suffix}"

    rows = [
        (doc_id, "\n".join(generate_line() for _ in range(7)), rng.choice(sites))
        for doc_id in range(150)
    ]
    rows += [(None, text, site) for text in EDGE_CASE_TEXTS for site in sites[:5]] + [
        (1, "own footer", "a")
    ] * 30
    rows += [rows[0], (2, "line 0\nunique\n" * 20_000, "b")]
    cleaned_df = BoilerplateRemover(min_sites=5).remove(
        with_clashing_columns(documents(spark, rows))
    )
    assert_same_rows(
        cleaned_df.select("doc_id", "text", "n_lines", "n_removed"),
        brute_force_remove_boilerplate(rows, 5),
    )


def test_exact_counts_correct_hll_errors_near_threshold(spark):
    exploded_df = (
        spark.range(270, 330)
        .toDF("line")
        .withColumn("doc_id", F.explode(F.sequence(F.lit(1), "line")))
    )
    lines_df = exploded_df.withColumn("site", F.xxhash64("line", "doc_id")).repartition(
        5
    )
    estimates_df = lines_df.groupBy("line").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("site", 5)).alias("sites")
    )
    assert estimates_df.filter("(sites >= 300) != (line >= 300)").count() > 5
    boilerplate_df = BoilerplateRemover(min_sites=300, sketch_bits=5).widespread(
        lines_df.union(lines_df)
    )
    assert_same_rows(
        boilerplate_df.select("line"), [(line,) for line in range(300, 330)]
    )


def test_keep_first_retains_one_copy_of_syndicated_article(spark):
    rows = [
        (3, "article\n", "a"),
        (2, "article\nfooter", "b"),
        (4, "footer\nnews", "c"),
        (5, "", "d"),
        (6, None, "d"),
    ]
    docs = with_clashing_columns(documents(spark, rows))
    cleaned_df = BoilerplateRemover(min_sites=2, keep_first=True).keep_content(docs)
    assert cleaned_df.columns == docs.columns
    assert_same_rows(
        cleaned_df.select("doc_id", "text"),
        [(2, "article\nfooter"), (4, "news"), (5, ""), (6, None)],
    )


def test_empty_input_returns_no_rows(spark):
    assert BoilerplateRemover().remove(documents(spark, [])).collect() == []
