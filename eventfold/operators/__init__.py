"""DataFrame -> DataFrame operators over the service's logs."""
