"""Build campaign audiences, with holdout control groups for measuring each campaign's effect."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, floor, lit, pmod, when, xxhash64

from tillroll.functions.rules import AT_RISK, CHAMPION, NEW
from tillroll.operators.customers import spend_sort_order
from tillroll.operators.ranking import with_running_sums
from tillroll.settings import LapsedRule

LOYALTY, WINBACK, CONVERSION = CAMPAIGNS = ("loyalty", "winback", "conversion")


def build_campaign_audiences(
    labelled: DataFrame,
    rule: LapsedRule = LapsedRule(),
    block_size: int = 10,
    seed: int = 1,
) -> DataFrame:
    """Assign eligible customers to a ``campaign`` and flag one per block of similar spenders as ``is_control``.

    Block randomisation balances spend between the control and treatment groups. The control position
    depends only on the seed, campaign and block number, so a partial final block may have no control.
    """
    segment = col("segment")
    campaign = (
        when(segment == CHAMPION, LOYALTY)
        .when((segment == AT_RISK) & (col("monetary") > rule.monetary), WINBACK)
        .when(segment == NEW, CONVERSION)
    )
    members = labelled.select(
        "CustomerID", campaign.alias("campaign"), "monetary"
    ).dropna()
    row_index = col("number") - 1
    block_no = floor(row_index / block_size) + 1
    control_position = pmod(xxhash64(lit(seed), "campaign", block_no), lit(block_size))
    ranked = with_running_sums(
        members, spend_sort_order(), {"number": lit(1)}, ["campaign"]
    )
    is_control = row_index % block_size == control_position
    return ranked.select(
        *members.columns, block_no.alias("block_no"), is_control.alias("is_control")
    )
