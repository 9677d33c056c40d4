"""Generate, bulk-load, audit and describe the decision-support dataset."""
