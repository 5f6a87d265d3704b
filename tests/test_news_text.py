"""News normalization rules, symbol tagging, fuzzy matching and ticker
search on small inputs built here."""

from __future__ import annotations

import pytest

from marketlake.functions.similarity import ratio
from marketlake.schemas import NEWS_RESULTS


def item(spark, **kw):
    base = dict(request_id=1, requested_symbol=None, feed="primary", arrival=0, fetched_at=None,
                title="t", description=None, snippet=None, url=None, page_age=None, age=None,
                published=None, published_at=None, date=None, extra_snippets=None, meta_url=None,
                provider=None)
    base.update(kw)
    return spark.createDataFrame([base], NEWS_RESULTS)


def test_similarity_known_values():
    assert ratio("telsa", "tesla") == pytest.approx(0.8)
    assert ratio("meat", "meta") == pytest.approx(0.75)
