"""Jobs that load the warehouse from the parameter lists, the catalogs and the observation feed."""
