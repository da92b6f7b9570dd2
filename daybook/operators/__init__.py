"""Reusable DataFrame operators.

    antijoin      SQL ``NOT IN`` with its null rules, plain or correlated by group.
    documents     HTML tables and lists, GeoJSON, GPX, EXIF location tags, SQLite
                  files and the known-value scan.
    enrich        Key batches, batched resolver calls and cache look-ups.
    features      Z-scores, principal components, k-means and cluster profiles.
    incremental   Key-mark loads with ledgers and date-keyed latest-fetch loads.
    payloads      Landed API responses flattened to typed rows.
    skew          Joins that split hot keys off to a map-side join.
    windows       Trailing periods, caps, row-frame means and top-n per group.
"""
