"""DataFrame -> DataFrame operators of the metering workload."""
