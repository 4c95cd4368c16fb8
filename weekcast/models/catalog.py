"""Feature lists, cluster fields and training weights of the forecasting models."""

from __future__ import annotations

# Features of the main model, also used by the k-means cluster models (17).
MAIN_FEATURES = [
    "lag_1", "lag_52", "is_high_outlier", "roll_mean_4", "cluster_trend_f", "cluster_volume_fs",
    "roll_median_4", "cluster_kmeans_fs", "epoch_week_cos", "cluster_hac_s", "epoch_week_sin",
    "life_to_date", "lag_4", "cluster_seasonal_fs", "lag_13", "cluster_gaussian_f", "build_4",
]

# Full feature list, used by the hierarchical-cluster models (28).
FULL_FEATURES = MAIN_FEATURES + [
    "item_id_encoded", "holiday_flag", "roll_median_13", "roll_std_4", "build_52", "roll_std_52",
    "roll_median_52", "roll_mean_52", "build_13", "roll_mean_13", "roll_std_13",
]

# Features of the seasonal-cluster models (16) and of the volume-cluster models (15).
SEASONAL_FEATURES = [f for f in MAIN_FEATURES if f != "cluster_gaussian_f"]
VOLUME_FEATURES = [f for f in MAIN_FEATURES if f not in ("cluster_gaussian_f", "lag_13")]

# Cluster columns of the feature table, in the order they are computed.
CLUSTER_COLUMNS = [
    "cluster_kmeans_fs", "cluster_gaussian_f", "cluster_hac_s", "cluster_seasonal_fs",
    "cluster_trend_f", "cluster_volume_fs",
]

# Fields that get one model per value, and the feature list of each ("all" is the main model).
MODEL_FEATURES = {
    "all": MAIN_FEATURES,
    "cluster_kmeans_fs": MAIN_FEATURES,
    "cluster_hac_s": FULL_FEATURES,
    "cluster_seasonal_fs": SEASONAL_FEATURES,
    "cluster_volume_fs": VOLUME_FEATURES,
}
CLUSTER_MODEL_FIELDS = ["cluster_kmeans_fs", "cluster_hac_s", "cluster_seasonal_fs", "cluster_volume_fs"]

# Forecast column of the models of each field.
PREDICTOR_OF_FIELD = {
    "all": "gbm_all", "cluster_kmeans_fs": "gbm_kmeans", "cluster_hac_s": "gbm_hac",
    "cluster_seasonal_fs": "gbm_seasonal", "cluster_volume_fs": "gbm_volume",
}

# Cluster models averaged with the main model into the ensemble forecast (volume models are
# scored but left out of the average).
ENSEMBLE_FIELDS = ["cluster_kmeans_fs", "cluster_hac_s", "cluster_seasonal_fs"]

# Training weights of features: 2 very important, 1 important (and the default), 0.5 less important.
FEATURE_WEIGHTS = {
    "holiday_flag": 2.0,
    "item_id_encoded": 1.0, "is_high_outlier": 1.0, "life_to_date": 1.0,
    "roll_mean_13": 0.5, "roll_median_13": 0.5, "roll_std_13": 0.5, "cluster_hac_s": 0.5, "lag_4": 0.5,
}


def model_features(field: str) -> list[str]:
    """Feature list of the models of ``field``; a field's own column is never a feature."""
    if field not in MODEL_FEATURES:
        raise ValueError(f"unknown cluster field: {field}")
    return [f for f in MODEL_FEATURES[field] if f != field]


def row_weight(features: list[str]) -> float:
    """Per-row training weight: the mean of the feature weights (the same for every row)."""
    return sum(FEATURE_WEIGHTS.get(f, 1.0) for f in features) / len(features)
