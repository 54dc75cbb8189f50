"""Write the ticket-level table used for segment analysis."""

from pyspark.sql import DataFrame

from skyledger.analytics.passengers import join_tickets_with_profiles
from skyledger.sources.folder import Folder

TICKET_PASSENGERS_TABLE = "ticket_passengers"


def write_ticket_passengers(
    tickets: DataFrame, passengers: DataFrame, processed: Folder
) -> DataFrame:
    """Write tickets joined with passenger profiles, and raise if the join changed the row count."""
    written_df = processed.write(
        TICKET_PASSENGERS_TABLE, join_tickets_with_profiles(tickets, passengers)
    )
    row_count = written_df.count()
    expected_count = tickets.count()
    if row_count != expected_count:
        raise RuntimeError(
            f"{processed.path(TICKET_PASSENGERS_TABLE)} has {row_count} rows for {expected_count} tickets."
        )
    return written_df
