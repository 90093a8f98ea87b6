"""Forecast and quantile queries against brute-force statements of their definitions."""

import math

import numpy as np

from atelier.plans import from_bronze


def test_seasonal_forecast_matches_least_squares(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    series = [r for r in from_bronze.monthly_revenue_series(spark, folder).collect() if r.ds is not None]
    got = {r.date_forecast: r for r in from_bronze.seasonal_forecast(spark, folder).collect()}
    first = min(r.ds for r in series)
    t = np.array([(r.ds.year - first.year) * 12 + r.ds.month - first.month for r in series], dtype=float)
    y = np.array([float(r.ca_net_ht) for r in series])
    slope, icpt = np.polyfit(t, y, 1)
    resid = y - (icpt + slope * t)
    months = np.array([r.ds.month for r in series])
    season = {m: resid[months == m].mean() for m in set(months)}
    fitted = icpt + slope * t + np.array([season[m] for m in months])
    s = np.std(y - fitted, ddof=1)
    assert len(got) == len(series) + 12
    for r, f in zip(series, fitted):
        g = got[r.ds]
        assert math.isclose(g.ca_prevu, f, rel_tol=1e-9, abs_tol=1e-6)
        assert math.isclose(g.intervalle_confiance_haut - g.ca_prevu, 1.2816 * s, rel_tol=1e-9)
    future = sorted(d for d, r in got.items() if r.ca_reel is None)
    last = max(r.ds for r in series)
    assert future[0] > last and len(future) == 12


def test_column_quantiles_within_rank_error(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    feats = from_bronze.sensor_feature_windows(spark, folder).collect()
    for q in from_bronze.column_quantiles(spark, folder).collect():
        vals = sorted(getattr(r, q.column_name) for r in feats if getattr(r, q.column_name) is not None)
        assert q.n == len(vals)
        for p, v in ((0.5, q.mediane), (0.95, q.p95)):
            target = math.ceil(p * len(vals))
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * len(vals)


def test_imputation_fills_with_one_median_per_column(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    raw = from_bronze.sensor_feature_windows(spark, folder).collect()
    imp = from_bronze.impute_sensor_features(spark, folder).collect()

    def key(r):
        return (r.capteur_id, r.ligne_production, r.zone, r.window_start)

    by_key = {key(r): r for r in imp}
    assert len(by_key) == len(raw) == len(imp)
    for col in ("temperature_avg", "temperature_std", "pression_avg", "pression_std", "humidite_avg", "humidite_std"):
        fills = {getattr(by_key[key(r)], col) for r in raw if getattr(r, col) is None}
        assert len(fills) <= 1
        assert all(getattr(by_key[key(r)], col) == getattr(r, col) for r in raw if getattr(r, col) is not None)
