"""Property-based tests for the solver kernels, using product counts too large for test tables."""

from itertools import product

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from visitplan.functions.days import decode_day_mask
from visitplan.solvers import kernels

DAY_SET_MEMBERSHIP = np.arange(64)[:, None] >> np.arange(6) & 1
COUNTS = st.integers(1, 5) | st.integers(1, 10**12)
property_test_settings = settings(
    max_examples=120, deadline=None, database=None, derandomize=True
)


@st.composite
def day_class(draw):
    day_mask = draw(st.integers(1, 63))
    start_day = draw(st.sampled_from(decode_day_mask(day_mask)))
    return {"days": day_mask, "start_day": start_day, "products": draw(COUNTS)}


CUSTOMERS = st.lists(
    st.lists(day_class(), min_size=1, max_size=12), min_size=1, max_size=6
)


def count_confined_products(classes):
    return np.array(
        [sum(c["products"] for c in classes if c["days"] | s == s) for s in range(64)]
    )


def compute_min_capacity(lower_bounds):
    return int((-(-lower_bounds[1:] // DAY_SET_MEMBERSHIP[1:].sum(axis=1))).max())


def validate_and_get_loads(classes, quotas):
    loads = np.array(quotas)
    assert (loads >= 0).all()
    assert not (loads * (1 - DAY_SET_MEMBERSHIP[[c["days"] for c in classes]])).any()
    assert (loads.sum(axis=1) <= [c["products"] for c in classes]).all()
    return loads


@property_test_settings
@given(CUSTOMERS, st.lists(st.just(0) | COUNTS, min_size=6, max_size=6))
def test_fit_under_caps_maximises_assigned_products(customers, caps):
    solutions = kernels.fit_under_caps(
        pa.array(customers), pa.array([caps] * len(customers))
    )
    for classes, quotas in zip(customers, solutions.to_pylist()):
        loads = validate_and_get_loads(classes, quotas)
        lower_bounds = count_confined_products(classes)
        assert (loads.sum(axis=0) <= caps).all()
        assert (
            loads.sum()
            == lower_bounds[63] - (lower_bounds - DAY_SET_MEMBERSHIP @ caps).max()
        )


@property_test_settings
@given(CUSTOMERS)
def test_fit_under_caps_leaves_no_negative_cost_cycle(customers):
    caps = [
        compute_min_capacity(count_confined_products(classes)) for classes in customers
    ]
    solutions = kernels.fit_under_caps(
        pa.array(customers), pa.array([[cap] * 6 for cap in caps])
    )
    for classes, quotas, cap in zip(customers, solutions.to_pylist(), caps):
        loads = validate_and_get_loads(classes, quotas)
        # Dummy node 0 turns a path of moves from any day to one with spare capacity into a cycle.
        cost = np.full((7, 7), np.inf)
        cost[0, 1:] = cost[1:, 0][loads.sum(axis=0) < cap] = 0
        for c, load in zip(classes, loads):
            for from_day, to_day in product(
                np.flatnonzero(load) + 1, decode_day_mask(c["days"])
            ):
                move_cost = int(from_day == c["start_day"]) - int(
                    to_day == c["start_day"]
                )
                cost[from_day, to_day] = min(cost[from_day, to_day], move_cost)
        for via in range(7):
            cost = np.minimum(cost, cost[:, via, None] + cost[via])
        assert cost.diagonal().min() >= 0


@property_test_settings
@given(CUSTOMERS)
def test_load_balancing_leaves_no_improving_move(customers):
    for classes, quotas in zip(
        customers, kernels.even_out(pa.array(customers)).to_pylist()
    ):
        loads = validate_and_get_loads(classes, quotas)
        daily_loads = loads.sum(axis=0)
        assert daily_loads.sum() == count_confined_products(classes)[63]
        for c, load in zip(classes, loads):
            assert (
                daily_loads[load > 0].max()
                - daily_loads[DAY_SET_MEMBERSHIP[c["days"]] == 1].min()
                <= 1
            )


@property_test_settings
@given(CUSTOMERS)
def test_allocated_loads_satisfy_lower_bounds_and_peak(customers):
    lower_bounds = np.array([count_confined_products(classes) for classes in customers])
    peak = compute_min_capacity(lower_bounds.sum(axis=0))
    allocations = kernels.share_out(
        pa.array([lower_bounds.tolist()]), pa.array([[peak] * 6])
    )
    daily_loads = np.array(allocations.to_pylist()[0])
    assert (daily_loads @ DAY_SET_MEMBERSHIP.T >= lower_bounds).all()
    assert (daily_loads.sum(axis=1) == lower_bounds[:, 63]).all()
    assert daily_loads.sum(axis=0).max() == peak


@property_test_settings
@given(CUSTOMERS)
def test_solution_is_independent_of_other_customers_in_batch(customers):
    batch = pa.array(customers)
    caps = pa.array(
        [
            [compute_min_capacity(count_confined_products(classes))] * 6
            for classes in customers
        ]
    )
    assert (
        kernels.fit_under_caps(batch[-1:], caps[-1:])
        == kernels.fit_under_caps(batch, caps)[-1:]
    )
    assert kernels.pour_in_order(batch[-1:]) == kernels.pour_in_order(batch)[-1:]
