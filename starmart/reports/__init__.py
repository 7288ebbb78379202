"""Reports on categories, locations, businesses, check-ins and users."""
