"""DataFrame transformations.

``joins``, ``ordering``, ``intervals``, ``ranges``, ``quantiles``, ``graphs`` and ``spelling`` are
general-purpose operators that stay parallel under key skew. The other modules apply them to the
fleet's tables and accept raw logs: duplicate rows count once.

Most operators are lazy and only build a query plan. Those that iterate or reuse an expensive result
run Spark jobs eagerly and materialize that result in the shared checkpoint directory. Some run a
lightweight count to check whether a hot key's rows need pruning.
"""
