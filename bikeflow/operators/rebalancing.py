"""Nightly bike moves from stations that gained bikes to stations that lost them."""

from __future__ import annotations

from typing import TYPE_CHECKING

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bikeflow.functions.geo import EARTH_RADIUS_M, haversine_m
from bikeflow.session import spread

if TYPE_CHECKING:
    import numpy as np
    import pandas as pd

MOVES = "date_day date, from_station_id string, to_station_id string, bikes long, from_lat double, from_lng double, to_lat double, to_lng double"


def cheapest_moves(cost: np.ndarray, give: np.ndarray, take: np.ndarray) -> np.ndarray:
    """Whole units to move from each row to each column so that all of ``give`` is placed at the least total cost.

    No column gets more than it can ``take``; together they can take all. Units
    are placed row by row along the cheapest path, which may send earlier units
    elsewhere. Prices of rows and columns keep all remaining costs at zero or
    more, so each path is found by settling columns in order of cost.
    """
    import numpy as np

    moved = np.zeros(cost.shape, dtype=np.int64)
    senders = [set() for _ in take]
    left, room = give.copy(), take.copy()
    row_price, column_price = np.zeros(len(give)), np.zeros(len(take))
    for source in range(len(give)):
        while left[source]:
            reach = cost[source] - row_price[source] - column_price
            via_row = np.full(len(take), source)
            settled = np.zeros(len(take), dtype=bool)
            # What is still to be settled, and what a shorter way must stay below: nothing does for settled columns.
            ahead, bound = reach.copy(), reach.copy()
            row_reach, via_column = np.full(len(give), np.inf), np.full(len(give), -1)
            row_reach[source] = 0
            reached_rows = {source}
            while True:
                column = int(ahead.argmin())
                settled[column] = True
                if room[column]:
                    break
                ahead[column], bound[column] = np.inf, -np.inf
                # Units that fill the column could make room by going elsewhere.
                for row in senders[column] - reached_rows:
                    reached_rows.add(row)
                    row_reach[row], via_column[row] = reach[column], column
                    onward = cost[row] - column_price
                    onward += reach[column] - row_price[row]
                    nearer = (onward < bound).nonzero()[0]
                    if len(nearer):
                        reach[nearer] = ahead[nearer] = bound[nearer] = onward[nearer]
                        via_row[nearer] = row
            end = reach[column]
            reached = np.isfinite(row_reach)
            row_price[reached] += end - row_reach[reached]
            column_price[settled] -= end - reach[settled]

            path, at = [], column
            while True:
                row = via_row[at]
                path.append((row, at, via_column[row]))
                if row == source:
                    break
                at = via_column[row]
            units = min(left[source], room[column], *(moved[row, back] for row, _, back in path[:-1]))
            for row, to, back in path:
                moved[row, to] += units
                senders[to].add(row)
                if row != source:
                    moved[row, back] -= units
                    if not moved[row, back]:
                        senders[back].discard(row)
            left[source] -= units
            room[column] -= units
    return moved


def plan_one_day(stations: pd.DataFrame) -> pd.DataFrame:
    """The moves of one date, given its stations with ``net_inflow`` and position."""
    import numpy as np
    import pandas as pd

    stations = stations.sort_values("station_id")
    giving, taking = stations[stations["net_inflow"] > 0], stations[stations["net_inflow"] < 0]
    (lat1, lng1), (lat2, lng2) = (np.radians(side[["latitude", "longitude"]].to_numpy().T) for side in (giving, taking))
    half = np.sin((lat2 - lat1[:, None]) / 2) ** 2 + np.cos(lat1)[:, None] * np.cos(lat2) * np.sin((lng2 - lng1[:, None]) / 2) ** 2
    cost = 2 * EARTH_RADIUS_M * np.arcsin(np.minimum(1, np.sqrt(half)))
    give, take = giving["net_inflow"].to_numpy(), -taking["net_inflow"].to_numpy()
    # All bikes of the side that has fewer are moved.
    moved = cheapest_moves(cost, give, take) if give.sum() <= take.sum() else cheapest_moves(cost.T, take, give).T
    row, column = np.nonzero(moved)
    start, end = giving.iloc[row], taking.iloc[column]
    sides = {"from_station_id": start["station_id"], "to_station_id": end["station_id"], "bikes": moved[row, column]}
    sides |= {"from_lat": start["latitude"], "from_lng": start["longitude"], "to_lat": end["latitude"], "to_lng": end["longitude"]}
    return pd.DataFrame({"date_day": stations["date_day"].iloc[0], **{name: np.asarray(values) for name, values in sides.items()}})


def rebalancing_plan(stock: DataFrame, latest: DataFrame) -> DataFrame:
    """Plan each date's moves so that as many bikes as possible move, over the least total distance.

    ``stock`` has ``station_id``, ``date_day`` and ``net_inflow``; ``latest``
    gives positions. Stations without one, or at (0, 0), take no part. Dates are
    planned in parallel, each in one task, which holds its giving by taking
    stations: 200 MB for 5,000 of each.
    """
    lat, lng = F.col("latitude"), F.col("longitude")
    placed = latest.where(lat.isNotNull() & lng.isNotNull() & ~F.isnan(lat) & ~F.isnan(lng) & ~((lat == 0) & (lng == 0)))
    uneven = stock.where("net_inflow <> 0").join(placed.select("station_id", "latitude", "longitude"), "station_id")
    # Planning takes long for few bytes, so dates are dealt out by number, not by size.
    dates = spread(uneven.select("date_day", "station_id", "net_inflow", "latitude", "longitude"), "date_day")
    moves = dates.groupBy("date_day").applyInPandas(plan_one_day, MOVES)
    distance = haversine_m(F.col("from_lat"), F.col("from_lng"), F.col("to_lat"), F.col("to_lng"))
    return moves.select("date_day", "from_station_id", "to_station_id", "bikes", distance.alias("distance_m"))
