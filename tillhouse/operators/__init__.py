"""The shop's business logic, implemented as DataFrame transformations.

``ranking``, ``joins``, ``sequences``, ``listing``, ``upserts`` and ``history`` are domain-agnostic.
They provide the skew-handling primitives that the other modules build on.
"""
