"""Product listings and traffic for content management system (CMS) pages."""
