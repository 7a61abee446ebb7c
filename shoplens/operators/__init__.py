"""DataFrame-to-DataFrame operators, one module per family.

``baskets``, ``preferences``, ``recommend``, ``logs``, ``members``, ``terms``
and ``classify``, plus ``pairs`` (skew-safe pair generation shared by the
basket and similarity operators).
"""
