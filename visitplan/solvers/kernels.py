"""NumPy kernels that redistribute counts across six days, vectorised over an Arrow batch of groups.

A *group* is a customer and its *members* are its classes of interchangeable products, or a team
and its customers. Only aggregated counts reach Python, so the work does not grow with a
customer's size. Each kernel returns, per group, six daily loads for each member.
"""

import sys
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle the kernels by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_DAYS = np.arange(6)
_DAY_SET_MEMBERSHIP = np.arange(64)[:, None] >> _DAYS & 1
_OFF_DIAGONAL_MASK = _DAYS[:, None] != _DAYS
# Each hop costs 1. Moving a product off its start day costs more than the hops of any path,
# so hop count only breaks ties.
_MOVE_COST = 8
_UNREACHABLE_COST = 127


class _Groups:
    """Index of contiguous groups of members in a flat array, built from the group sizes."""

    def __init__(self, sizes: np.ndarray):
        self.sizes = sizes
        self.starts = np.cumsum(sizes) - sizes
        self.owner = np.repeat(np.arange(len(sizes)), sizes)

    def total(self, values: np.ndarray) -> np.ndarray:
        """Sum the members' values per group."""
        return np.add.reduceat(values, self.starts)

    def take(self, amounts: np.ndarray, capacity: np.ndarray) -> np.ndarray:
        """Allocate each group's amount to its members in order, up to each member's capacity."""
        prefix_sum = np.cumsum(capacity, axis=0) - capacity
        return np.clip(
            (amounts + prefix_sum[self.starts])[self.owner] - prefix_sum, 0, capacity
        )

    def to_arrow(self, loads: np.ndarray) -> pa.Array:
        """Convert the members' six daily loads to an Arrow array with one nested list per group."""
        member_loads = pa.ListArray.from_arrays(
            np.arange(0, loads.size + 1, 6), loads.ravel()
        )
        return pa.ListArray.from_arrays(
            np.append(self.starts, len(loads)), member_loads
        )


def _unpack_classes(classes: pa.Array) -> tuple[_Groups, np.ndarray, np.ndarray]:
    """Return the groups and each class's valid days and initial loads (all on its start day)."""
    fields = map(classes.flatten().field, ("days", "start_day", "products"))
    days, start_day, products = (field.to_numpy() for field in fields)
    loads = products[:, None] * (start_day[:, None] - 1 == _DAYS)
    return (
        _Groups(classes.value_lengths().to_numpy()),
        _DAY_SET_MEMBERSHIP[days] == 1,
        loads,
    )


def _make_class_capacity_fn(valid_days: np.ndarray) -> Callable:
    """Build a capacity function that lets a class move a day's full load to any other valid day."""
    valid_edges = valid_days[:, None, :] & _OFF_DIAGONAL_MASK
    return lambda members, loads: loads[:, :, None] * valid_edges[members]


def _find_shortest_paths(edge_cost: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Run Floyd-Warshall per group, returning the path cost and next hop between any two days."""
    cost = np.where(edge_cost == _UNREACHABLE_COST, np.float32("inf"), edge_cost)
    next_hop = np.broadcast_to(_DAYS.astype(np.int8), cost.shape)
    for via in _DAYS:
        via_cost = cost[:, :, via, None] + cost[:, None, via, :]
        next_hop = np.where(via_cost < cost, next_hop[:, :, via, None], next_hop)
        cost = np.minimum(cost, via_cost)
    return cost, next_hop


def _shift_load(
    groups: _Groups,
    loads: np.ndarray,
    capacity_fn: Callable,
    propose_moves: Callable,
    cost: np.ndarray | None = None,
) -> np.ndarray:
    """Move load between days along shortest paths until no group has a feasible proposed move.

    ``capacity_fn(members, loads)`` returns how much each member can move between any two days.
    ``propose_moves(active, totals, path_cost)`` returns, per active group and for any two days,
    the amount to move and a priority, lowest first. ``cost`` holds each member's edge costs, which
    default to 1. Load moves in bulk, and converged groups are skipped in later iterations.
    """
    active = np.arange(len(groups.sizes))
    members = np.arange(len(loads))
    while len(active):
        group_idx = np.arange(len(active))
        member_idx = np.arange(len(members))
        owner = groups.owner
        capacity = capacity_fn(members, loads[members])
        member_cost = np.where(
            capacity > 0,
            1 if cost is None else cost[members],
            np.int8(_UNREACHABLE_COST),
        )
        edge_cost = np.minimum.reduceat(member_cost, groups.starts)
        path_cost, next_hop = _find_shortest_paths(edge_cost)

        proposed, priority = propose_moves(
            active, groups.total(loads[members]), path_cost
        )
        is_feasible = (proposed > 0) & np.isfinite(path_cost)
        day, target_day = np.divmod(
            np.where(is_feasible, priority, np.inf).reshape(-1, 36).argmin(1), 6
        )
        amount = (proposed * is_feasible)[group_idx, day, target_day]

        # Traverse each group's path, limiting its amount to the bottleneck capacity.
        path_edges = []
        while (is_moving := day != target_day).any():
            next_day = np.where(is_moving, next_hop[group_idx, day, target_day], day)
            edge = member_idx, day[owner], next_day[owner]
            edge_capacity = capacity[edge] * (
                member_cost[edge] == edge_cost[group_idx, day, next_day][owner]
            )
            amount = np.where(
                is_moving, np.minimum(amount, groups.total(edge_capacity)), amount
            )
            path_edges.append((day[owner], next_day[owner], edge_capacity))
            day = next_day
        for src, dst, edge_capacity in path_edges:
            flow = groups.take(amount, edge_capacity)
            loads[members, src] -= flow
            loads[members, dst] += flow

        has_moved = amount > 0
        active = active[has_moved]
        members = members[has_moved[owner]]
        groups = _Groups(groups.sizes[has_moved])
    return loads


def _make_cap_policy(caps: np.ndarray) -> Callable:
    """Build a policy that moves load above a day's cap to the cheapest day with spare capacity."""

    def propose_moves(active, totals, path_cost):
        excess = totals - caps[active]
        return np.minimum(excess[:, :, None], -excess[:, None, :]), path_cost

    return propose_moves


def fit_under_caps(classes: pa.Array, caps: pa.Array) -> pa.Array:
    """Assign as many products as six daily caps allow, moving the fewest off their start day.

    This is a minimum-cost maximum flow by successive shortest paths.
    """
    groups, valid_days, loads = _unpack_classes(classes)
    caps = caps.flatten().to_numpy().reshape(-1, 6)
    is_start_day = (loads > 0).astype(np.int8)
    cost = 1 + _MOVE_COST * (is_start_day[:, :, None] - is_start_day[:, None, :])
    loads = _shift_load(
        groups, loads, _make_class_capacity_fn(valid_days), _make_cap_policy(caps), cost
    )
    return groups.to_arrow(loads - groups.take(groups.total(loads) - caps, loads))


def even_out(classes: pa.Array) -> pa.Array:
    """Move products directly to valid days with at least two fewer products until convergence."""

    def propose_moves(_, totals, path_cost):
        load_diff = totals[:, :, None] - totals[:, None, :]
        return load_diff // 2 * (path_cost == 1), -load_diff

    groups, valid_days, loads = _unpack_classes(classes)
    return groups.to_arrow(
        _shift_load(groups, loads, _make_class_capacity_fn(valid_days), propose_moves)
    )


def maximise_weekly_value(
    classes: pa.Array, rates: pa.Array, spans: np.ndarray, shares: np.ndarray
) -> pa.Array:
    """Maximise weekly value: the sum of each day's rate times ``utility(products)``.

    ``utility(n)`` sums ``shares * n / sqrt(1 + (n / spans)^2)``. It is concave, so an allocation
    with no improving path is globally optimal.
    """
    groups, valid_days, loads = _unpack_classes(classes)
    rates = rates.flatten().to_numpy().reshape(-1, 6)

    def marginal_utility(count):
        """Compute utility(n) - utility(n - 1) in a form that is numerically stable for any n."""
        n = np.maximum(count, 1)[..., None].astype(float)
        norm = np.hypot(1, n / spans)
        prev_norm = np.hypot(1, (n - 1) / spans)
        return (
            shares * (2 * n - 1) / (norm * prev_norm * (n * prev_norm + (n - 1) * norm))
        ).sum(axis=-1)

    def propose_moves(active, totals, _):
        def net_marginal_gain(rows, amount):
            gain = rates[active[rows]] * marginal_utility(totals[rows] + amount)
            loss = rates[active[rows]] * marginal_utility(totals[rows] - amount + 1)
            return (
                gain[:, None, :]
                - np.where(totals[rows] >= amount, loss, np.inf)[:, :, None]
            )

        all_rows = np.arange(len(active))
        proposed, rows, amount = np.zeros((len(active), 6, 6), np.int64), all_rows, 1
        while len(rows):
            is_improving = net_marginal_gain(rows, amount) > 0
            proposed[rows] = np.where(is_improving, amount, proposed[rows])
            rows, amount = rows[is_improving.any(axis=(1, 2))], 2 * amount
        return proposed, -net_marginal_gain(all_rows, 1)

    return groups.to_arrow(
        _shift_load(groups, loads, _make_class_capacity_fn(valid_days), propose_moves)
    )


def share_out(floors: pa.Array, caps: pa.Array) -> pa.Array:
    """Allocate daily loads that satisfy each member's floors and the group's six daily caps.

    A member's floors are lower bounds on its load for each of the 64 sets of days. A move between
    two days is limited by the minimum slack of the sets containing the source but not the
    destination.
    """
    groups = _Groups(floors.value_lengths().to_numpy())
    floors = floors.flatten().flatten().to_numpy().reshape(-1, 64)

    def compute_capacity(members, loads):
        slack = _DAY_SET_MEMBERSHIP @ loads.T - floors[members].T
        capacity = np.zeros((len(members), 6, 6), np.int64)
        for src, dst in np.argwhere(_OFF_DIAGONAL_MASK):
            capacity[:, src, dst] = slack[
                _DAY_SET_MEMBERSHIP[:, src] > _DAY_SET_MEMBERSHIP[:, dst]
            ].min(axis=0)
        return capacity

    latest_feasible_loads = np.diff(floors[:, (1 << np.arange(7)) - 1])
    propose_moves = _make_cap_policy(caps.flatten().to_numpy().reshape(-1, 6))
    return groups.to_arrow(
        _shift_load(groups, latest_feasible_loads, compute_capacity, propose_moves)
    )


def pour_in_order(classes: pa.Array) -> pa.Array:
    """Water-fill valid days class by class, returning the cumulative daily loads after each."""
    groups, valid_days, loads = _unpack_classes(classes)
    group_loads = np.zeros((len(groups.sizes), 6), np.int64)
    for class_idx in range(groups.sizes.max(initial=0)):
        is_active = groups.sizes > class_idx
        member_idx = groups.starts[is_active] + class_idx
        day_loads = group_loads[is_active]
        products = loads[member_idx].sum(axis=1, keepdims=True)
        sorted_loads = np.sort(
            np.where(valid_days[member_idx], day_loads, day_loads.max() + products),
            axis=1,
        )
        level = ((products + sorted_loads.cumsum(axis=1)) // (_DAYS + 1)).min(
            axis=1, keepdims=True
        )
        is_fillable = valid_days[member_idx] & (day_loads <= level)
        added = (level - day_loads) * is_fillable
        added += is_fillable & (
            is_fillable.cumsum(axis=1) <= products - added.sum(axis=1, keepdims=True)
        )
        loads[member_idx] = group_loads[is_active] = day_loads + added
    return groups.to_arrow(loads)
