"""Serve the dashboard from precomputed datasets, without reading the source data or the tickets."""

from dataclasses import dataclass, replace
from datetime import date
from typing import Self

from pyspark.sql import DataFrame

from skyledger.analytics import dashboard, fleet, revenue, traffic
from skyledger.analytics.dashboard import DashboardFilters
from skyledger.jobs.outputs import load_outputs
from skyledger.operators.ranking import descending_order
from skyledger.rules import AS_OF_DATE
from skyledger.schemas import MASTER_TABLE, REVENUE_OUTPUTS
from skyledger.session import materialize
from skyledger.sources.folder import Folder, MissingDatasetError


@dataclass(frozen=True)
class PreparedData:
    """The persisted master table and the three revenue outputs."""

    master: DataFrame
    revenue_by_route: DataFrame
    revenue_by_month: DataFrame
    revenue_by_class: DataFrame

    @classmethod
    def open(cls, processed: Folder, output: Folder) -> Self:
        """Load the datasets, or raise ``MissingDatasetError`` listing every missing one."""
        if missing := processed.missing([MASTER_TABLE]) + output.missing(
            REVENUE_OUTPUTS
        ):
            raise MissingDatasetError(
                f"The dashboard cannot be served without {', '.join(missing)}; run the build."
            )
        return cls(
            processed.read(MASTER_TABLE), **load_outputs(output, REVENUE_OUTPUTS)
        )

    def condensed(self) -> Self:
        """Pre-aggregate the master table in one scan, so page cost is independent of the number of flights."""
        return replace(self, master=materialize(dashboard.condensed(self.master)))

    def kpis(self, filters: DashboardFilters = DashboardFilters()) -> DataFrame:
        return dashboard.kpis(filters.view(self.master), self.revenue_by_route)

    def page(
        self,
        filters: DashboardFilters = DashboardFilters(),
        top_n: int = 10,
        as_of: date = AS_OF_DATE,
        ascending: bool = False,
    ) -> dict[str, DataFrame]:
        """Return a lazily evaluated DataFrame for each dashboard panel, keyed by panel name.

        The filter options, monthly revenue and cabin revenue cover all data and ignore ``filters``.
        """
        filtered_df = filters.view(self.master)
        continent_df = traffic.flights_by_continent(filtered_df)
        return {
            "filter_options": dashboard.filter_options(self.master),
            "kpis": self.kpis(filters),
            "kpi_cards": dashboard.build_kpi_cards(filtered_df, self.revenue_by_route),
            "top_routes": dashboard.top_routes(filtered_df, top_n, ascending),
            "continent_volume": continent_df.orderBy(
                *descending_order("total_flights", "origin_continent")
            ),
            "top_aircraft": dashboard.get_top_aircraft(
                filtered_df, top_n, as_of.year, ascending
            ),
            "aircraft_maintenance": fleet.compute_maintenance_status(
                filtered_df, as_of.year
            ),
            "top_revenue_routes": dashboard.get_top_revenue_routes(
                filtered_df, self.revenue_by_route, top_n, ascending
            ),
            "monthly_revenue": revenue.to_monthly_series(self.revenue_by_month).orderBy(
                "period"
            ),
            "cabin_revenue": self.revenue_by_class.orderBy(
                *descending_order("total_revenue", "class")
            ),
            "route_revenue_detail": dashboard.route_revenue_detail(
                filtered_df, self.revenue_by_route
            ),
        }
