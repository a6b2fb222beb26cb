"""Default settings shared across topics."""

# By default, jobs hold out data from this year onward.
TEST_START_YEAR = 2020

# First and last test years of the walk-forward folds.
FIRST_FOLD_YEAR = 2012
LAST_FOLD_YEAR = 2022
