import pytest

from spindlewatch.models.inputs import (
    AUTOENCODER,
    CLASSIFIER,
    NETWORK,
    apply_preprocessing,
    labelled_predictors,
    fit_preprocessing,
    model_inputs,
)
from spindlewatch.schema import SENSORS
from tests.made_up import make_dataframe, reading, make_request


@pytest.mark.parametrize(
    ("model", "leading", "measures"),
    [
        (
            CLASSIFIER,
            ["type"],
            "temp_diff_k power_kw temp_ratio torque_per_rpm temp_x_speed torque_x_wear",
        ),
        (
            AUTOENCODER,
            [],
            "temp_diff_k power_kw temp_ratio torque_per_rpm temp_x_speed torque_x_wear",
        ),
        (
            NETWORK,
            ["type"],
            "temp_diff_k power_kw wear_rate temp_ratio torque_per_rpm torque_x_wear",
        ),
    ],
)
def test_model_inputs_have_expected_column_order(spark, model, leading, measures):
    requests_df = make_dataframe(spark, "scoring_requests", [make_request(1)])
    assert model_inputs(requests_df, model).columns == [
        *leading,
        *SENSORS,
        *measures.split(),
    ]


def test_derived_features_for_default_request(spark):
    features = (
        model_inputs(make_dataframe(spark, "scoring_requests", [make_request(1)]))
        .drop("type", *SENSORS)
        .first()
    )
    assert list(features) == pytest.approx(
        [10.5, 6.282723, 0.066667, 1.035223, 0.026667, 15750, 4000], abs=1e-6
    )


def test_training_data_excludes_product_id_and_mode_flags(spark):
    columns = labelled_predictors(
        make_dataframe(spark, "sensor_readings", [reading(1)]), CLASSIFIER
    ).columns
    assert len(columns) == 2 + 12
    assert not {"product_id", "twf", "hdf", "pwf", "osf", "rnf"} & set(columns)


def test_error_lists_all_missing_predictors(spark):
    df = make_dataframe(spark, "sensor_readings", [reading(1)]).drop(
        "type", "torque_nm"
    )
    with pytest.raises(
        ValueError, match="type, torque_nm, power_kw, torque_per_rpm, torque_x_wear$"
    ):
        labelled_predictors(df, CLASSIFIER)


def test_preprocessing_imputes_exact_median_and_most_frequent_type(spark):
    train_rows = [
        make_request(0, torque_nm=torque, type=type_code)
        for torque, type_code in zip([1, 2, 3, 14, None], [*"MLML", None])
    ]
    fitted = fit_preprocessing(
        make_dataframe(spark, "scoring_requests", train_rows),
        ["torque_nm", "air_temp_k", "type"],
    )
    test_rows = [
        make_request(1, torque_nm=None, type=None),
        make_request(2, torque_nm=4.5, air_temp_k=300.1, type="H"),
    ]
    imputed_row, unseen_type_row = apply_preprocessing(
        make_dataframe(spark, "scoring_requests", test_rows), fitted
    ).collect()
    assert list(imputed_row) == pytest.approx([(2.5 - 4.5) / 23**0.5, 0, 0, 1, 0])
    assert list(unseen_type_row) == pytest.approx([0, 2, 0, 0, 0])
