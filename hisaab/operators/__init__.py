"""DataFrame-to-DataFrame operators, one module per domain.

* ``ledger``     cleaning, period totals, category shares and breakdowns, checks
* ``budget``     typed matrix, long form, month views, keyed upserts
* ``splits``     shared-expense cleaning, pending debt, counterparties
* ``portfolio``  trades from notes, holdings, sales, valuation, value history
* ``market``     fund feed, equity listing, daily prices and calendars
* ``forms``      ledger rows and goals from form submissions
* ``registers``  card, subscription and asset registers
* ``ordering``   distributed global positions and spreading before expansion
"""
