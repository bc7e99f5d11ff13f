"""DataFrame-to-DataFrame operators.  Each module groups one kind of work:

``columns`` projections and type changes, ``filters`` row filters,
``cleaning`` missing values and duplicates, ``joins`` equi-joins,
``aggregate`` measures and quantiles, ``quantiles`` exact quantiles that
scale past one task (distributed rank selection), ``reshape`` melt/pivot/crosstab,
``windows`` first rows and shares, ``ordering`` sorts and top-k, ``sets``
unions and overlapping groups, ``profile`` column profiles and
distributions, ``outliers`` IQR fences and frequency tiers, ``stats``
correlations and t-tests.
"""
