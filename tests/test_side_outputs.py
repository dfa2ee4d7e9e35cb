"""Tests for job side outputs: rejected records, exports and dashboard tables."""

from pathlib import Path

import pandas as pd
import pytest

from basketry.defaults import YEARS
from basketry.plans import (
    indices,
    loading,
    official,
    panels,
    quality,
    quotes,
    validation,
)
from basketry.sources.deliveries import basket_layout, read_basket_csv
from tests.support import assert_rows, load, to_pandas, write_tables


def exported(export_dir):
    """Read all files of a CSV export into one pandas DataFrame, without using Spark."""
    paths = sorted(Path(export_dir).glob("*.csv"))
    options = {
        "keep_default_na": False,
        "na_values": [""],
        "float_precision": "round_trip",
    }
    return pd.concat(
        [pd.read_csv(path, **options) for path in paths], ignore_index=True
    )


def read_exported_lines(export_dir):
    """Check the headers of a basket export and return each partition's data lines in order."""
    lines_by_partition = {}
    for path in sorted(Path(export_dir).glob("*/*.csv")):
        header, *lines = path.read_bytes().decode().removesuffix("\n").split("\n")
        assert header == ",".join(basket_layout().names)
        lines_by_partition.setdefault(path.parent.name, []).extend(lines)
    return lines_by_partition


def assert_same_frame(actual, expected):
    sorted_pdfs = (
        pdf.sort_values(list(pdf.columns), ignore_index=True)
        for pdf in (actual, expected)
    )
    pd.testing.assert_frame_equal(*sorted_pdfs, check_exact=True)


@pytest.mark.parametrize(
    "job, source, table",
    [
        (indices.chained_index, "basket_wide", "chained_refused"),
        (validation.compare_to_official, "basket_wide", "refused"),
        (panels.panel_fixed_index, "basket_panel", "panel_fixed_refused"),
        (panels.panel_chained_index, "basket_panel", "panel_chained_refused"),
    ],
)
def test_every_basket_is_either_published_or_rejected(
    spark, awkward_dir, tmp_path, job, source, table
):
    published_ids = set(to_pandas(job(spark, awkward_dir, str(tmp_path))).basket_id)
    rejected_pdf = pd.read_parquet(tmp_path / table)
    assert len(rejected_pdf) > 0 and rejected_pdf.reason.notna().all()
    assert sorted([*published_ids, *rejected_pdf.basket_id]) == sorted(
        load(awkward_dir, source).basket_id.unique()
    )


def test_rejected_files_match_rejected_lines(spark, awkward_dir, tmp_path):
    loading.load_basket_csv(spark, awkward_dir, str(tmp_path))
    rejected_pdf = to_pandas(loading.delivery_rejects(spark, awkward_dir))
    bad_lines_pdf = rejected_pdf.query(
        "file_kind == 'basket' and line_no > 0"
    ).sort_values("line_no")
    expected = bad_lines_pdf.groupby(["delivery_id", "file_kind"], as_index=False).agg(
        n_bad_lines=("line_no", "size"),
        first_bad_line=("line_no", "first"),
        reason=("reason", "first"),
    )
    assert_same_frame(pd.read_parquet(tmp_path / "basket_refused"), expected)


def test_cleaned_export_round_trips_through_loader(spark, tmp_path):
    texts = [
        f'"item, {n}",food,"$1,{n:03}.50",n/a,3,4,5,6,1,1,1,1,1,' for n in range(300)
    ]
    lines = [
        (7, "basket", line_no, text)
        for line_no, text in enumerate(["header", *texts], start=1)
    ]
    lines += [(8, "basket", 2, "rent,,€9" + ",1" * 11), (8, "basket", 3, "too,short")]
    loading.clean_prices(
        spark, write_tables(tmp_path, delivery_lines=lines), f"{tmp_path}/out"
    )

    large_dir, small_dir = (
        f"{tmp_path}/out/exports/cleaned/delivery_id={delivery_id}"
        for delivery_id in (7, 8)
    )
    expected = [
        (f"item, {n}", "food", 1000.5 + n, None, 3, 4, 5, 6, *[1] * 5, None)
        for n in range(300)
    ]
    assert_rows(read_basket_csv(spark, large_dir), expected)
    assert_rows(read_basket_csv(spark, small_dir), [("rent", None, 9, *[1] * 11)])
    assert len(list(Path(large_dir).glob("*.csv"))) > 1
    assert exported(large_dir).item.tolist() == [row[0] for row in expected]
    assert pd.read_parquet(tmp_path / "out/set_aside_lines").line_text.tolist() == [
        "too,short"
    ]


def test_cleaned_export_preserves_order_of_edge_case_lines(spark, tmp_path):
    # The edge-case and malformed lines are synthetic.
    trailing_cells = ",1" * 11
    lines = [
        (1, "basket", 9, f'"a ""b"", c", food ,"$1,200"{trailing_cells}\r'),
        (1, "basket", 3, f'"",,n/a{trailing_cells}'),
        (1, "basket", 3, f'"",,n/a{trailing_cells}'),
        (1, "basket", 2, "," * 13),
        (1, "basket", 4, None),
        (1, "basket", 5, ""),
        (1, "basket", None, f"unnumbered,,1{trailing_cells}"),
        (2, "basket", 2, f'"open,,1{trailing_cells}'),
        (3, None, 2, f"kindless,,1{trailing_cells}"),
        (None, "basket", 2, f"größe,,€2{trailing_cells}"),
    ]
    loading.clean_prices(
        spark, write_tables(tmp_path, delivery_lines=lines), f"{tmp_path}/out"
    )
    assert read_exported_lines(tmp_path / "out/exports/cleaned") == {
        "delivery_id=1": [
            "," * 13,
            f",,{trailing_cells}",
            f",,{trailing_cells}",
            f'"a ""b"", c", food ,1200{trailing_cells}',
        ],
        "delivery_id=__HIVE_DEFAULT_PARTITION__": [f"größe,,2{trailing_cells}"],
    }
    assert pd.read_parquet(tmp_path / "out/set_aside_lines").delivery_id.tolist() == [2]


def test_partitioned_wide_export_round_trips_through_loader(
    spark, sample_dir, tmp_path
):
    wide_pdf = to_pandas(panels.panel_to_wide(spark, sample_dir, str(tmp_path))).fillna(
        {"category": ""}
    )
    partitions = {path.name for path in (tmp_path / "exports/wide").glob("basket_id=*")}
    assert partitions == {f"basket_id={basket_id}" for basket_id in wide_pdf.basket_id}
    largest_id = wide_pdf.basket_id.mode()[0]
    for partition, expected in {
        "": wide_pdf,
        f"basket_id={largest_id}": wide_pdf[wide_pdf.basket_id == largest_id],
    }.items():
        loaded_pdf = to_pandas(
            read_basket_csv(spark, f"{tmp_path}/exports/wide/{partition}")
        )
        assert_same_frame(
            loaded_pdf.fillna({"category": ""}), expected.drop(columns="basket_id")
        )


def test_wide_export_writes_edge_case_panel_rows_in_order(any_spark, tmp_path):
    panel_rows = [
        (1, 'b, "c"', "old", 2020, 1.5, None),
        (1, 'b, "c"', " new ", 2021, None, None),
        (1, 'b, "c"', None, 2025, None, 2.0),
        (1, "", None, 2020, None, None),
        (1, None, "no item", 2020, 1.0, 1.0),
        (1, "too early", None, 2019, 1.0, 1.0),
        *[(2, "twice", None, 2020, 1.0, 1.0)] * 2,
        (None, "größe", "", 2020, -1.0, None),
    ]
    panels.panel_to_wide(
        any_spark, write_tables(tmp_path, basket_panel=panel_rows), f"{tmp_path}/out"
    )
    assert read_exported_lines(tmp_path / "out/exports/wide") == {
        "basket_id=1": ['""' + "," * 13, '"b, ""c""", new ,1.5' + "," * 11 + "2.0"],
        "basket_id=__HIVE_DEFAULT_PARTITION__": ['größe,"",-1.0' + "," * 11],
    }
    assert pd.read_parquet(tmp_path / "out/wide_refused").basket_id.tolist() == [2]


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_every_rejected_basket_has_a_cause(spark, data_root, tmp_path, scale):
    validation.compare_to_official(spark, f"{data_root}/{scale}", str(tmp_path))
    causes_pdf = to_pandas(quality.refusal_causes(spark, f"{data_root}/{scale}"))
    rejected_pdf = pd.read_parquet(tmp_path / "refused")
    assert (
        set(rejected_pdf.merge(causes_pdf).basket_id)
        == set(rejected_pdf.basket_id)
        == set(causes_pdf.basket_id)
    )


def test_official_export_matches_returned_levels(spark, awkward_dir, tmp_path):
    yearly_pdf = to_pandas(
        official.annualize_official(spark, awkward_dir, str(tmp_path))
    )
    expected = yearly_pdf[["series_id", "year", "official_index", "yoy"]]
    assert_same_frame(exported(tmp_path / "exports/official"), expected)


def test_quote_panel_weights_sum_to_total_spending(spark, awkward_dir, tmp_path):
    quotes.index_from_quotes(spark, awkward_dir, str(tmp_path))
    deduplicated_pdf = load(awkward_dir, "price_quotes").drop_duplicates()
    spending = deduplicated_pdf.query(
        "item.notna() and price > 0 and quantity > 0"
    ).eval("price * quantity")
    assert pd.read_parquet(tmp_path / "quote_panel").weight.sum() == pytest.approx(
        spending.sum()
    )


def test_imputation_changes_only_flagged_prices(spark, awkward_dir, tmp_path):
    quality.impute_missing_prices(spark, awkward_dir, str(tmp_path))
    imputed_pdf = pd.read_parquet(tmp_path / "completed_baskets")
    original_pdf = load(awkward_dir, "basket_wide")
    for year in YEARS[1:]:
        price_col = f"price_{year}"
        is_observed = imputed_pdf[f"basis_{year}"].isna() & (imputed_pdf[price_col] > 0)
        imputed_pdf[price_col] = imputed_pdf[price_col].where(is_observed)
        original_pdf[price_col] = original_pdf[price_col].where(
            original_pdf[price_col] > 0
        )
    assert_same_frame(imputed_pdf[original_pdf.columns], original_pdf)


def test_dashboard_lists_all_baskets_and_extracts_only_accepted_ones(
    spark, awkward_dir, tmp_path
):
    extract_pdf = to_pandas(
        validation.dashboard_extract(spark, awkward_dir, str(tmp_path))
    )
    baskets_pdf = pd.read_parquet(tmp_path / "dashboard_baskets")
    assert sorted(baskets_pdf.basket_id) == sorted(
        load(awkward_dir, "basket_wide").basket_id.unique()
    )
    assert set(baskets_pdf.basket_id[baskets_pdf.refusal.isna()]) == set(
        extract_pdf.basket_id
    )
    groups = pd.read_parquet(tmp_path / "dashboard_groups").groupby(["year", "grain"])
    assert (groups.households.sum().groupby("year").nunique() == 1).all()


@pytest.mark.parametrize(
    "job", [indices.export_results_csv, validation.compare_to_official]
)
def test_rerun_overwrites_previous_output(
    spark, awkward_dir, sample_dir, tmp_path, job
):
    job(spark, sample_dir, str(tmp_path))
    assert (
        job(spark, awkward_dir, str(tmp_path)).count()
        == job(spark, awkward_dir).count()
    )
