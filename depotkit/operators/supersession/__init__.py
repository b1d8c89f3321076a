"""Item supersession: replacing an old item with a new one.

The old item's demand history is copied to its substitute so that purchasing can forecast it. A
ledger records the copied amounts, making each copy idempotent and reversible. The old item is
retired once its stock is depleted.
"""
