"""Made-up delivery rows shared by the refresh tests."""

import datetime as dt

from tablewright.sources.tables import AD_DELIVERY, BRAND_MAP, CAMPAIGN_HIERARCHY

PARAMS = {"start_date": "2024-01-01", "end_date": "2024-01-14", "refresh_qtr": "T1"}


def delivery_rows(**overrides):
    # Two made-up delivery rows of one campaign, one buy, one product code.
    base = dict(campaign_id=1, dma="north/east", buy="buy1", bda_start_week=dt.date(2024, 1, 1),
                bda_end_week=dt.date(2024, 1, 7), client_code="C1", product_code="P1", fiscal_year="FY24",
                quarter_month="Q3-M1", campaign_name="camp", media_channel="tv", media_subchannel="ctv",
                campaign_objective="reach", campaign_target="all", estimate_description="e", estimate_number="1",
                product_code_brand_name="P1 - brand", brand="agencyOMD", impressions=10,
                loaded_at=dt.datetime(2024, 1, 8))
    rows = [dict(base), dict(base, bda_start_week=dt.date(2024, 1, 8), bda_end_week=dt.date(2024, 1, 14),
                              impressions=5)]
    for i, patch in overrides.items():
        rows[int(i[1:])].update(patch)
    return [tuple(r[f.name] for f in AD_DELIVERY.fields) for r in rows]


def tables(spark, delivery, brand=None, hierarchy=None):
    """Delivery, brand map and hierarchy as tables; one mapped product code and one known campaign by default."""
    return (
        spark.createDataFrame(delivery, AD_DELIVERY),
        spark.createDataFrame(brand or [("P1", "Brand One")], BRAND_MAP),
        spark.createDataFrame(hierarchy or [(1, "E1", "Event", "N", "Camp", "Ch", "BC", "MT", None, None)], CAMPAIGN_HIERARCHY),
    )
