"""The four data marts: bridge, inventory, lanes and supplier scorecard.

The three aggregated marts are built in two steps: compute *totals* (mergeable partial aggregates),
then derive means and ratios from them. Full builds, incremental loads and streaming jobs
therefore share one definition of every measure.
"""
