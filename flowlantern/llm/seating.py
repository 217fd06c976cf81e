"""Gibbs sampling of per-dish table counts in the Chinese restaurant process.

Given an auxiliary Gamma variable per restaurant, its dishes are conditionally independent (Teh, 2006). The ``c``
customers of a dish then occupy ``t`` tables with probability proportional to ``S(c, t) * weight ** t``, where the
generalised Stirling number ``S`` sums over all seating arrangements with ``t`` tables. Predictions depend on the
arrangement only through ``t``, so a single draw resamples all customers of a dish at once.
"""

from __future__ import annotations

import numpy as np

# Maximum customer count with precomputed Stirling numbers. Larger counts use a saddle-point approximation.
TABULATED_CUSTOMERS = 128


def log_stirling(discount: float, max_customers: int) -> np.ndarray:
    """Return a lookup table of ``log S(c, t)``, indexed by ``[c, t]``, for ``c`` up to ``max_customers``."""
    log_s = np.full((max_customers + 1, max_customers + 1), -np.inf)
    log_s[0, 0] = log_s[1, 1] = 0
    for customers in range(1, max_customers):
        tables = np.arange(1, customers + 1)
        existing_table_term = log_s[customers, tables] + np.log(
            customers - discount * tables
        )
        log_s[customers + 1, tables] = np.logaddexp(
            log_s[customers, tables - 1], existing_table_term
        )
        log_s[customers + 1, customers + 1] = 0
    return log_s


def sample_table_counts(
    customers: np.ndarray,
    weights: np.ndarray,
    discount: float,
    rng: np.random.Generator,
) -> np.ndarray:
    """Sample the number of tables for each dish."""
    tables = customers.copy()
    log_s = log_stirling(discount, TABULATED_CUSTOMERS)
    sizes = np.minimum(customers, TABULATED_CUSTOMERS + 1).astype(np.uint16)
    dishes_by_size = np.split(
        np.argsort(sizes, kind="stable"), np.cumsum(np.bincount(sizes))[:-1]
    )
    for size, dish_idx in enumerate(dishes_by_size):
        if size > TABULATED_CUSTOMERS:
            tables[dish_idx] = _sample_table_counts_approx(
                customers[dish_idx], weights[dish_idx], discount, rng
            )
        elif size > 1 and len(dish_idx):
            logits = log_s[size, 1 : size + 1] + np.outer(
                np.log(weights[dish_idx]), np.arange(1, size + 1)
            )
            tables[dish_idx] = 1 + (
                logits - np.log(rng.standard_exponential(logits.shape))
            ).argmax(1)
    return tables


def _sample_table_counts_approx(
    customers: np.ndarray,
    weights: np.ndarray,
    discount: float,
    rng: np.random.Generator,
) -> np.ndarray:
    """Sample table counts as one plus a binomial matching the saddle-point mean (to second order) and variance."""
    low = np.full(len(customers), -60.0)
    high = np.full(len(customers), 60.0)
    for _ in range(45):
        middle = (low + high) / 2
        odds = np.exp(middle)
        first_size = (1 - discount) * odds
        rest_size = weights * odds * (1 + odds) ** -discount
        exceeds_target = first_size + rest_size > customers - 1
        low = np.where(exceeds_target, low, middle)
        high = np.where(exceeds_target, middle, high)
    mean = weights / discount * -np.expm1(-discount * np.log1p(odds))
    variance = rest_size * (1 + first_size) + first_size * (1 + odds)
    skew = rest_size * (1 + first_size) ** 2 + first_size * (1 + odds) * (
        rest_size + 1 + 2 * odds
    )
    mean = np.minimum(
        mean + rest_size * (skew / variance - 1 - first_size) / (2 * variance),
        customers - 1,
    )
    success_prob = np.clip(rest_size**2 / variance / mean, 1e-3, 1)
    trials = np.maximum(np.ceil(mean), np.round(mean / success_prob))
    return np.minimum(
        customers, 1 + rng.binomial(trials.astype(np.int64), mean / trials)
    )
