"""Full log replay, in which each entry sees the effects of all earlier entries.

The replay is set-based and does not iterate over the log. Entries get a sequence number (`turn`), their effects are
recorded as versioned facts, and their reads are resolved by as-of lookups on those facts using joins and windows.
"""
