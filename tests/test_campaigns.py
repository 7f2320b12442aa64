import random
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from patronage.operators.campaigns import holdout_split
from patronage.plans import campaigns
from tests.results import assert_tables_equal, index_by_customer, run_reference_sql
from tests.shops import customer, noon, make_purchase, write_shop


@pytest.mark.parametrize("shop", ["medium_shop", "odd_shop", "idle_shop"])
def test_holdout_is_unbiased_ten_percent_sample_of_each_stratum(spark, request, shop):
    shop = request.getfixturevalue(shop)
    split_df = campaigns.campaign_holdout_split(spark, shop)
    assert_tables_equal(
        split_df.select("customer_id", "campaign"),
        run_reference_sql("campaign_audiences", shop),
    )
    members = index_by_customer(split_df).join(
        index_by_customer(run_reference_sql("customer_profile", shop)),
        rsuffix="_stated",
    )
    assert list(members.membership_level) == list(members.membership_level_stated)
    for _, stratum in members.groupby(["campaign", "membership_level"]):
        n_holdout = len(stratum) // 10
        assert set(stratum.stratum_size) == {len(stratum)}
        assert stratum.is_holdout.sum() == n_holdout
        for sorted_stratum in (
            stratum.sort_index(),
            stratum.sort_values("total_spent"),
        ):
            assert (
                abs(
                    sorted_stratum.is_holdout[: len(stratum) // 2].sum() - n_holdout / 2
                )
                <= 1 + 3 * n_holdout**0.5
            )


def test_holdout_depends_on_seed_but_not_partitioning(spark):
    audience_df = spark.range(2000).selectExpr(
        "string(id) AS customer_id", "'loyalty' AS campaign", "NULL AS level"
    )

    def collect_holdout(df, seed):
        return set(
            holdout_split(df, balance_by="level", seed=seed)
            .where("is_holdout")
            .collect()
        )

    baseline = collect_holdout(audience_df, 1)
    assert len(baseline) == 200
    assert (
        collect_holdout(
            audience_df.repartition(7).sortWithinPartitions(F.desc("customer_id")), 1
        )
        == baseline
    )
    assert len(collect_holdout(audience_df, 2) & baseline) < 50


def test_uplift_recovers_simulated_treatment_effect(spark, tmp_path):
    # Regular customers convert at 50% regardless of treatment. Only "reactivation" has an effect,
    # and only on lapsed customers.
    rng = random.Random(11)
    customers, purchases, contacts = [], [], []
    for i in range(6000):
        is_regular, contact_date = i % 2 == 0, date(2024, 3, 1) + timedelta(
            rng.randrange(240)
        )
        customer_id = f"{'regular' if is_regular else 'lapsed'} {i}"
        campaign = rng.choice(["reactivation", "loyalty"])
        is_holdout = rng.random() < 0.5
        purchase_dates = [
            contact_date - timedelta(30 * months)
            for months in (range(1, 9) if is_regular else [14])
        ]
        received_reactivation = campaign == "reactivation" and not is_holdout
        if rng.random() < (
            0.5 if is_regular else 0.4 if received_reactivation else 0.05
        ):
            purchase_dates.append(contact_date + timedelta(3))
        customers.append(customer(customer_id))
        purchases += [
            make_purchase(f"{customer_id} {day}", customer_id, day)
            for day in purchase_dates
        ]
        contact = {
            "contact_id": i,
            "customer_id": customer_id,
            "campaign": campaign,
            "is_holdout": is_holdout,
        }
        contacts.append(contact | {"contacted_at": noon(contact_date)})
    for customer_id, months_ago in (("regular now", range(1, 9)), ("lapsed now", [14])):
        customers.append(customer(customer_id))
        purchases += [
            make_purchase(
                f"{customer_id} {n}",
                customer_id,
                date(2024, 12, 31) - timedelta(30 * n),
            )
            for n in months_ago
        ]
    shop = write_shop(
        tmp_path,
        shop_customers=customers,
        shop_transactions=purchases,
        campaign_contacts=contacts,
    )

    scores = campaigns.campaign_uplift_scores(
        spark, shop, output_dir=tmp_path / "output"
    )
    uplift = {(row.customer_id, row.campaign): row.uplift for row in scores.collect()}
    assert len(uplift) == 2 * len(customers)
    assert uplift["lapsed now", "reactivation"] == pytest.approx(0.35, abs=0.07)
    for no_effect_key in [
        ("lapsed now", "loyalty"),
        ("regular now", "reactivation"),
        ("regular now", "loyalty"),
    ]:
        assert uplift[no_effect_key] == pytest.approx(0, abs=0.07)
    quintiles = (
        spark.read.parquet(str(tmp_path / "output/reports/uplift_by_fifth"))
        .sort("fifth")
        .collect()
    )
    assert quintiles[-1].observed_uplift > quintiles[0].observed_uplift + 0.2


def test_uplift_scores_are_valid_on_edge_cases_and_empty_without_campaigns(
    spark, odd_shop, idle_shop
):
    scores = campaigns.campaign_uplift_scores(spark, odd_shop).toPandas()
    assert (
        scores.customer_id.nunique()
        == run_reference_sql("customer_profile", odd_shop).num_rows
    )
    assert scores.probability_if_sent.between(0, 1).all()
    assert scores.uplift.equals(
        scores.probability_if_sent - scores.probability_if_held_out
    )
    no_holdout_campaigns = (
        run_reference_sql("campaign_lift", odd_shop)
        .to_pandas()
        .query("holdout_contacts == 0")
        .campaign
    )
    assert list(scores.uplift.isna()) == list(
        scores.campaign.isin(no_holdout_campaigns)
    )
    assert campaigns.campaign_uplift_scores(spark, idle_shop).collect() == []


def test_uplift_uses_per_campaign_control_group_with_hundreds_of_campaigns(
    spark, tmp_path
):
    # No campaign has a treatment effect, but the audiences have different baseline conversion rates.
    contact_date = date(2024, 3, 1)
    customer_ids = [f"C{i:03d}" for i in range(120)]
    purchases = [
        make_purchase(customer_id, customer_id, contact_date + timedelta(3))
        for customer_id in customer_ids[:20]
    ]
    audiences = {f"keen {i}": customer_ids[:40] for i in range(150)}
    audiences |= {f"cool {i}": customer_ids[15:65] for i in range(150)} | {
        "no control group": customer_ids
    }
    assignments = [
        (campaign, customer_id)
        for campaign, audience in audiences.items()
        for customer_id in audience
    ]
    contacts = [
        {
            "contact_id": i,
            "customer_id": customer_id,
            "campaign": campaign,
            "contacted_at": noon(contact_date),
        }
        | {
            "is_holdout": campaign != "no control group"
            and customer_ids.index(customer_id) % 5 == 0
        }
        for i, (campaign, customer_id) in enumerate(assignments)
    ]
    customers = list(map(customer, customer_ids))
    shop = write_shop(
        tmp_path,
        shop_customers=customers,
        shop_transactions=purchases,
        campaign_contacts=contacts,
    )

    scores = campaigns.campaign_uplift_scores(spark, shop).where("customer_id = 'C119'")
    scores = scores.toPandas().set_index("campaign")
    assert len(scores) == 301 and list(scores.index[scores.uplift.isna()]) == [
        "no control group"
    ]
    assert scores.uplift.abs().max() < 1e-6
    assert list(scores.probability_if_held_out[["keen 0", "cool 0"]]) == pytest.approx(
        [0.5, 0.1], abs=0.01
    )
