"""Jobs that publish events to topics and load topics into the warehouse."""
