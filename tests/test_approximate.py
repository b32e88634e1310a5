"""The approximate fits stay within their stated rank error on real tables."""

import numpy as np

from sunlit.columns import CLIPPED_COLUMNS, VALID_MEDIAN_COLUMNS
from sunlit.operators import transforms
from sunlit.plans import cleaning_jobs


def _ranks_ok(values, v, p, tol=0.001):
    values = np.sort(values)
    n = len(values)
    below = np.searchsorted(values, v, side="left")
    upto = np.searchsorted(values, v, side="right")
    # some rank r of v (below <= r <= upto) lies within the allowed window
    return below <= (p + tol) * n and upto >= (p - tol) * n


def test_approx_valid_medians_rank_error(spark, mid_folder):
    corrected = cleaning_jobs._corrected(spark, mid_folder)
    got = {r.column_name: r.median for r in cleaning_jobs.approx_valid_medians(spark, mid_folder).collect()}
    data = corrected.select(*VALID_MEDIAN_COLUMNS).toPandas()
    for c in VALID_MEDIAN_COLUMNS:
        assert _ranks_ok(data[c].dropna().to_numpy(), got[c], 0.5), c


def test_approx_clip_bounds_rank_error(spark, mid_folder):
    _s, _d, cleaned = cleaning_jobs._clean_training(spark, mid_folder)
    derived = transforms.derive_features(cleaned).select(*CLIPPED_COLUMNS).toPandas()
    got = {r.column_name: (r.lower, r.upper) for r in cleaning_jobs.approx_clip_bounds(spark, mid_folder).collect()}
    assert set(got) == set(CLIPPED_COLUMNS)
    for c in CLIPPED_COLUMNS:
        col = derived[c].dropna().to_numpy()
        assert _ranks_ok(col, got[c][0], 0.01), (c, "lower")
        assert _ranks_ok(col, got[c][1], 0.99), (c, "upper")


def test_approx_scale_stats_rank_error(spark, mid_folder):
    rows = cleaning_jobs.approx_robust_scale_stats(spark, mid_folder).collect()
    assert len(rows) == 24
    clipped = cleaning_jobs._clipped(spark, mid_folder, "percentile").toPandas()
    for r in rows:
        assert r.iqr >= 0 and r.scale == (r.iqr if r.iqr != 0 else 1.0)
        assert _ranks_ok(clipped[r.column_name].dropna().to_numpy(), r.median, 0.5), r.column_name
