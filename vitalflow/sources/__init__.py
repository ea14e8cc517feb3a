"""Sources and sinks: table reads, CSV, the message feed and layer and serving sinks."""
