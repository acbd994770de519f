WITH routes (product_type, route) AS (
    VALUES ('HomeLoan', '/home-loans/information'), ('TermDeposit', '/term-deposits/information'),
           ('SavingsAccount', '/savings-accounts/information'), ('BankAccount', '/bank-accounts/information'),
           ('PersonalLoan', '/personal-loans/information'), ('CreditCard', '/credit-cards/information'),
           ('CarInsurance', '/car-insurance/information'), ('HomeInsurance', '/home-insurance/information'),
           ('TravelInsurance', '/travel-insurance/information'), ('PetInsurance', '/pet-insurance/information'),
           ('ShareAccount', '/share-trading/information'),
           ('BusinessLoan', '/small-business/business-loans/information'),
           ('PrepaidTravelCard', '/travel-money/prepaid-travel-cards'), ('MarginLoan', '/margin-loans')
)
SELECT product_type, product_id, lower(replace(provider_name, ' ', '-')) AS provider_slug,
       CASE
           WHEN route IS NOT NULL THEN 'example.com' || route || '/' || provider_slug
           WHEN product_type = 'InternationalMoneyTransfer' THEN 'example.com/international-money-transfer'
           ELSE ' '
       END AS product_page_link
FROM products
LEFT JOIN routes USING (product_type)
