"""Distributed search for the best splits of many nodes at once, exact over all observed values.

Sorting every feature for every node would shuffle the whole table many times. Instead:

1. ``examples`` caches the training rows once and discretizes each feature into quantile bins, called *cells*.
2. ``frontier`` tells the tasks which nodes are open and which *ranges* of cells may still contain the best split.
3. ``narrowing`` counts classes per *bucket* of one or more cells. It shuffles only those counts and prunes the
   buckets that provably cannot contain the best split. On very large tables it is repeated with finer buckets.
4. ``sweeping`` shuffles the few remaining values in balanced *bundles* of ranges and evaluates each candidate.

``passes`` runs these steps within the memory limits in ``budgets``. Each pass covers all open nodes of all trees,
and only the split decisions are collected to the driver.
"""
