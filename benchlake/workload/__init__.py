"""Decision-support workload reports over retail and wholesale schemas."""
