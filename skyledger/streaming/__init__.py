"""Streaming jobs that keep warehouse tables up to date as files arrive.

Updates can arrive arbitrarily late, so a watermark could never evict state from a state store. The jobs keep their
state in date-partitioned tables instead: a batch reads only the dates it affects, so old partitions add no cost.
"""
