WITH routes (product_type, route) AS (
    VALUES ('HomeLoan', '/home-loans/information'), ('TermDeposit', '/term-deposits/information'),
           ('SavingsAccount', '/savings-accounts/information'), ('BankAccount', '/bank-accounts/information'),
           ('PersonalLoan', '/personal-loans/information'), ('CreditCard', '/credit-cards/information'),
           ('BusinessLoan', '/small-business/business-loans/information'), ('CarInsurance', '/insurance/car-insurance'),
           ('HomeInsurance', '/insurance/home-insurance'), ('TravelInsurance', '/insurance/travel-insurance'),
           ('ShareAccount', '/share-trading'), ('PrepaidTravelCard', '/travel-money/prepaid-travel-cards'),
           ('MarginLoan', '/margin-loans'), ('PetInsurance', '/insurance/pet-insurance'),
           ('InternationalMoneyTransfer', '/international-money-transfer/resources/providers')
)
SELECT product_type, product_id,
       CASE
           WHEN route IS NULL THEN ' '
           WHEN product_type IN ('PetInsurance', 'InternationalMoneyTransfer')
               THEN 'example.com' || route || '/' || lower(replace(provider_name, ' ', '-'))
           ELSE 'example.com' || route || '/' || lower(replace(provider_name || '/' || product_group_name, ' ', '-'))
               || '/' || product_group_id || '?id=' || product_id
       END AS product_page_link
FROM products
LEFT JOIN routes USING (product_type)
