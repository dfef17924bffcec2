import numpy as np
import pytest

from tablewright.frames import create_local_df
from tablewright.llm.host_rules import (
    fit_beta_prior,
    drop_rejected,
    extract_host,
    evaluate_documents,
    measure_text,
)
from tests.llm.corpus import documents, edge_case_records, random_text
from tests.support import bag, rows


def test_computes_text_metrics():
    assert measure_text("é# b\n\né# b\n \n \nc é# b".encode(), window=2) == (
        7,
        10,
        3,
        1,
        6,
        3,
    )
    assert measure_text(b"a " * 8, window=8)[4] == 0
    assert measure_text(b"a " * 9, window=8)[4] == 9
    assert measure_text(b"", window=8) == (0, 0, 0, 0, 0, 0)


def test_rejects_entire_low_quality_host_unless_sample_is_small(spark):
    host_counts = {
        "spam": (60, 45),
        "unlucky": (3, 2),
        None: (20, 19),
        **{f"fine{n}": (20, n % 3) for n in range(30)},
    }
    pages = [
        (host, page < num_bad)
        for host, (num_pages, num_bad) in host_counts.items()
        for page in range(num_pages)
    ]
    docs = documents(
        spark,
        [
            (i, "short" if is_bad else random_text(30, i), host)
            for i, (host, is_bad) in enumerate(pages)
        ],
    )
    kept_counts = rows(drop_rejected(docs), "source")
    assert (
        kept_counts["spam",],
        kept_counts["unlucky",],
        kept_counts[None,],
        kept_counts["fine1",],
    ) == (0, 1, 1, 19)


def test_recovers_beta_prior_from_hosts_of_varying_size(spark):
    rng = np.random.default_rng(1)
    sizes = rng.integers(1, 60, 5000)
    hosts = zip(
        sizes.tolist(),
        rng.binomial(sizes, rng.beta(2, 8, len(sizes))).tolist(),
        strict=True,
    )
    prior = fit_beta_prior(
        create_local_df(spark, hosts, "host_docs long, host_failures long")
    )
    assert prior == pytest.approx((2, 8), rel=0.15)


def test_evaluates_every_edge_case_row(spark):
    evaluated_df = evaluate_documents(
        documents(spark, [*edge_case_records(), (5, "short", "books")]),
        host="'one host'",
    )
    failed_ids = (1, 2, 3, 5)
    passed_ids = (4, 4, 5, 5, None, -7, 2**62)
    assert rows(evaluated_df, "doc_id", "kept") == bag(
        *[(i, False) for i in failed_ids], *[(i, True) for i in passed_ids]
    )


def test_extracts_host_from_url(spark):
    urls = create_local_df(
        spark,
        [("https://WWW.Example.org/a?b",), ("http://m.me/x",), ("a b",), (None,)],
        "url string",
    )
    assert rows(urls.select(extract_host("url"))) == bag(
        ("example.org",), ("m.me",), (None,), (None,)
    )
