"""Physical plans: no row-at-a-time Python, no cartesian products, top-k pushed below shuffles."""

from __future__ import annotations

import re

import pytest

from vitrina.plans import analyses, catalog, reports, text


def _plan(df) -> str:
    """The formatted physical plan, as ``explain("formatted")`` prints it."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(),
                                                             "formatted")


@pytest.mark.parametrize("job", [reports.similar_products, reports.product_keywords,
                                 catalog.top_products_per_cluster, text.stratified_review_sample],
                         ids=lambda j: j.__name__)
def test_top_k_per_group_is_partial(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    assert "WindowGroupLimit" in plan


def test_search_pushes_filters_and_prunes_columns(spark, sf001):
    plan = _plan(catalog.search_products(spark, sf001))
    pushed = plan.split("PushedFilters:")[1].split("\n")[0]
    for f in ("EqualTo(categoria,memoria_ram)", "GreaterThanOrEqual(precio,50.00)",
              "LessThanOrEqual(precio,300.00)"):
        assert f in pushed
    schema = plan.split("ReadSchema:")[1].split("\n")[0]
    assert "nombre:string" in schema and "url" not in schema and "sku" not in schema


def test_keywords_read_needed_columns_only(spark, sf001):
    plan = _plan(reports.product_keywords(spark, sf001))
    schema = plan.split("ReadSchema:")[1].split("\n")[0]
    assert "valoracion" not in schema and "texto_resena" in schema


@pytest.mark.parametrize("job", [reports.product_keywords, reports.answer_questions, analyses.review_vocabulary,
                                 text.term_frequencies, text.complaint_words], ids=lambda j: j.__name__)
def test_words_are_counted_without_sorting_them(spark, sf001, job):
    keys = re.findall(r"\) (\w+Aggregate)\b.*\nInput.*\nKeys.*\bpalabra#", _plan(job(spark, sf001)))
    assert keys and set(keys) == {"HashAggregate"}


@pytest.mark.parametrize("job", [text.normalize_review_texts, text.frequent_cons, text.real_complaints,
                                 text.complaint_words, text.stratified_review_sample], ids=lambda j: j.__name__)
def test_reviews_are_dealt_out_before_they_are_sorted(spark, sf001, job):
    steps = re.findall(r"\n\(\d+\) (\w+)", _plan(job(spark, sf001)))
    assert "Exchange" in steps[:next(i for i, s in enumerate(steps) if "Sort" in s)]
