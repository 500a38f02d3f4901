"""Statistical models of demand, spend and ratings.

Each model first aggregates sales by branch, category or month, then fits on those aggregates.
"""
