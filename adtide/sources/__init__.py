"""Sources and sinks: table loading, raw JSON deliveries, landing and export."""
